WITH e AS (
  SELECT c.employee_id, c.department, c.salary, min(v.drop_id) AS drop_id
  FROM emp_current c JOIN emp_valid v ON v.employee_id = c.employee_id AND strftime(v.ds, '%Y-%m-%d') = c.ds
   AND (v.first_name, v.last_name, v.email, v.phone_number, v.job_title) IS NOT DISTINCT FROM (c.first_name, c.last_name, c.email, c.phone_number, c.job_title)
   AND (v.department, v.salary, v.hire_date, v.address) IS NOT DISTINCT FROM (c.department, c.salary, c.hire_date, c.address)
  WHERE c.ds_deleted IS NULL GROUP BY ALL
), d AS (
  SELECT c.department_id, c.name, c.budget, min(v.drop_id) AS drop_id
  FROM dept_current c JOIN dept_valid v ON v.department_id = c.department_id AND strftime(v.ds, '%Y-%m-%d') = c.ds
   AND (v.name, v.phone_number, v.budget, v.address) IS NOT DISTINCT FROM (c.name, c.phone_number, c.budget, c.address)
  WHERE c.ds_deleted IS NULL GROUP BY ALL
), figures AS (
  SELECT d.department_id, d.name, 'total_salary' AS figure, e.drop_id, count(*) AS records, CAST(sum(e.salary) AS BIGINT) AS amount
  FROM d JOIN e ON e.department = d.name GROUP BY ALL
  UNION ALL
  SELECT department_id, name, 'budget', drop_id, 1, budget FROM d WHERE name IN (SELECT department FROM e)
)
SELECT f.department_id, f.name, f.figure, f.drop_id, x.file_name, x.ds, f.records, f.amount FROM figures f JOIN extract_drops x ON x.drop_id = f.drop_id
