WITH late AS (
  SELECT min(a.ds) AS d FROM emp_drops a JOIN emp_drops b ON b.landed_at < a.landed_at AND b.ds > a.ds
)
SELECT * FROM employee_history_backfill WHERE ds >= strftime((SELECT d FROM late), '%Y-%m-%d')
