WITH eq_t AS (
  SELECT l.drop_id, l.line_no, l.ds, l.employee_id,
         l.drop_id IN (SELECT drop_id FROM emp_drops) AS accepted,
         l.salary IS NOT NULL AND NOT coalesce(regexp_full_match(trim(l.salary), '[0-9]+(\.0+)?')
             AND TRY_CAST(regexp_extract(trim(l.salary), '^[0-9]+') AS BIGINT) IS NOT NULL, false) AS bad_salary,
         l.hire_date IS NOT NULL AND NOT coalesce(regexp_full_match(l.hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(l.hire_date, '%Y-%m-%d') IS NOT NULL, false) AS bad_hire_date
  FROM employee_lines l
), eq_conflicts AS (
  SELECT ds, employee_id FROM emp_versions GROUP BY ds, employee_id HAVING count(*) > 1
), eq_r AS (
  SELECT t.drop_id, t.line_no, t.ds, t.employee_id,
         CASE WHEN NOT t.accepted THEN 'bad_header'
              WHEN t.employee_id IS NULL THEN 'null_key'
              WHEN t.bad_salary THEN 'bad_salary'
              WHEN t.bad_hire_date THEN 'bad_hire_date'
              WHEN c.employee_id IS NOT NULL THEN 'conflicting_key' END AS reason
  FROM eq_t t LEFT JOIN eq_conflicts c ON c.ds = t.ds AND c.employee_id = t.employee_id
),
dq_t AS (
  SELECT l.drop_id, l.line_no, l.ds, l.department_id,
         l.drop_id IN (SELECT drop_id FROM dept_drops) AS accepted,
         l.budget IS NOT NULL AND NOT coalesce(regexp_full_match(trim(l.budget), '[0-9]+(\.0+)?')
             AND TRY_CAST(regexp_extract(trim(l.budget), '^[0-9]+') AS BIGINT) IS NOT NULL, false) AS bad_budget
  FROM department_lines l
), dq_conflicts AS (
  SELECT ds, department_id FROM dept_versions GROUP BY ds, department_id HAVING count(*) > 1
), dq_r AS (
  SELECT t.drop_id, t.line_no, t.ds, t.department_id,
         CASE WHEN NOT t.accepted THEN 'bad_header'
              WHEN t.department_id IS NULL THEN 'null_key'
              WHEN t.bad_budget THEN 'bad_budget'
              WHEN c.department_id IS NOT NULL THEN 'conflicting_key' END AS reason
  FROM dq_t t LEFT JOIN dq_conflicts c ON c.ds = t.ds AND c.department_id = t.department_id
)
SELECT ds, entity, reason, count(*) AS lines FROM (
  SELECT ds, 'employee' AS entity, reason FROM eq_r WHERE reason IS NOT NULL
  UNION ALL
  SELECT ds, 'department', reason FROM dq_r WHERE reason IS NOT NULL
) GROUP BY ds, entity, reason
