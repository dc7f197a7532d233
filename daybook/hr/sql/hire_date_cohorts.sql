SELECT CAST(year(hire_date) AS INTEGER) AS hire_year, department, count(*) AS employees,
       CAST(sum(salary) AS BIGINT) AS total_salary
FROM (SELECT * FROM employee_history_backfill WHERE ds <= strftime((SELECT d FROM emp_newest), '%Y-%m-%d') QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY ds DESC) = 1 AND ds_deleted IS NULL) GROUP BY 1, 2
