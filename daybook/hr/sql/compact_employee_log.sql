WITH c AS (SELECT max(ds) AS d FROM emp_days WHERE ds <= (SELECT d FROM emp_middle))
SELECT employee_id, first_name, last_name, email, phone_number, job_title, department, salary, hire_date, address, ds_first, ds_deleted, strftime((SELECT d FROM c), '%Y-%m-%d') AS ds
FROM (SELECT * FROM employee_history_backfill WHERE ds <= strftime((SELECT d FROM c), '%Y-%m-%d') QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY ds DESC) = 1 AND ds_deleted IS NULL)
UNION ALL
SELECT employee_id, first_name, last_name, email, phone_number, job_title, department, salary, hire_date, address, ds_first, ds_deleted, ds FROM employee_history_backfill WHERE ds > strftime((SELECT d FROM c), '%Y-%m-%d')
