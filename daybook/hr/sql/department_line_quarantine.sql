WITH t AS (
  SELECT l.drop_id, l.line_no, l.ds, l.department_id,
         l.drop_id IN (SELECT drop_id FROM dept_drops) AS accepted,
         l.budget IS NOT NULL AND NOT coalesce(regexp_full_match(trim(l.budget), '[0-9]+(\.0+)?')
             AND TRY_CAST(regexp_extract(trim(l.budget), '^[0-9]+') AS BIGINT) IS NOT NULL, false) AS bad_budget
  FROM department_lines l
), conflicts AS (
  SELECT ds, department_id FROM dept_versions GROUP BY ds, department_id HAVING count(*) > 1
), r AS (
  SELECT t.drop_id, t.line_no, t.ds, t.department_id,
         CASE WHEN NOT t.accepted THEN 'bad_header'
              WHEN t.department_id IS NULL THEN 'null_key'
              WHEN t.bad_budget THEN 'bad_budget'
              WHEN c.department_id IS NOT NULL THEN 'conflicting_key' END AS reason
  FROM t LEFT JOIN conflicts c ON c.ds = t.ds AND c.department_id = t.department_id
)
SELECT * FROM r WHERE reason IS NOT NULL
