SELECT employee_id, first_name, last_name, email, phone_number, job_title, department, salary, hire_date, address, ds_first, ds_deleted, ds FROM (SELECT * FROM employee_history_backfill WHERE ds <= strftime((SELECT d FROM emp_newest), '%Y-%m-%d') QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY ds DESC) = 1 AND ds_deleted IS NULL)
