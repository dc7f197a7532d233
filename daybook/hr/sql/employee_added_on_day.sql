WITH b AS (SELECT * FROM employee_history_backfill WHERE ds <= strftime((SELECT d - 1 FROM emp_newest), '%Y-%m-%d') QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY ds DESC) = 1 AND ds_deleted IS NULL),
s AS (SELECT * FROM employee_snapshot WHERE ds = (SELECT d FROM emp_newest))
SELECT employee_id, first_name, last_name, email, phone_number, job_title, department, salary, hire_date, address, strftime(ds, '%Y-%m-%d') AS ds_first, CAST(NULL AS VARCHAR) AS ds_deleted,
       strftime(ds, '%Y-%m-%d') AS ds
FROM s WHERE employee_id NOT IN (SELECT employee_id FROM b)
