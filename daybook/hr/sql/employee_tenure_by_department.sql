WITH e AS (
  SELECT * FROM employee_history_backfill WHERE ds <= strftime((SELECT d FROM emp_newest), '%Y-%m-%d')
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY ds DESC) = 1 AND ds_deleted IS NULL
)
SELECT department, count(*) AS employees,
       avg(CAST((SELECT d FROM emp_newest) - hire_date AS INTEGER)) AS avg_tenure_days,
       max(CAST((SELECT d FROM emp_newest) - hire_date AS INTEGER)) AS max_tenure_days
FROM e GROUP BY department
