WITH s AS (
  SELECT e.employee_id, e.ds, d.ord,
         d.ord - row_number() OVER (PARTITION BY e.employee_id ORDER BY d.ord) AS grp
  FROM employee_snapshot e JOIN emp_days d ON d.ds = e.ds
)
SELECT employee_id, min(ds) AS first_day, max(ds) AS last_day, CAST(count(*) AS INTEGER) AS days_present,
       max(ord) < (SELECT max(ord) FROM emp_days) AS ended
FROM s GROUP BY employee_id, grp
