WITH e AS (SELECT * FROM employee_history_backfill WHERE ds <= strftime((SELECT d FROM emp_middle), '%Y-%m-%d') QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY ds DESC) = 1 AND ds_deleted IS NULL), d AS (SELECT * FROM department_history_backfill WHERE ds <= strftime((SELECT d FROM emp_middle), '%Y-%m-%d') QUALIFY row_number() OVER (PARTITION BY department_id ORDER BY ds DESC) = 1 AND ds_deleted IS NULL),
totals AS (SELECT department, CAST(sum(salary) AS BIGINT) AS total_salary FROM e GROUP BY department)
SELECT d.name, t.total_salary, d.budget,
       CAST(t.total_salary AS DOUBLE) / NULLIF(CAST(d.budget AS DOUBLE), 0) AS salary_pct_budget
FROM d JOIN totals t ON d.name = t.department
