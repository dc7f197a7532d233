WITH l AS (SELECT ds, employee_id, count(*) AS lines FROM emp_valid GROUP BY ds, employee_id),
     v AS (SELECT ds, employee_id, count(*) AS versions FROM emp_versions GROUP BY ds, employee_id)
SELECT l.ds, l.employee_id, l.lines, v.versions, v.versions > 1 AS conflicting
FROM l JOIN v ON l.ds = v.ds AND l.employee_id = v.employee_id
WHERE l.lines >= 2
