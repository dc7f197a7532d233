SELECT employee_id, first_name, last_name, email, phone_number, job_title, department, salary, hire_date, address, ds_first, ds_deleted, ds FROM employee_history_backfill WHERE ds < strftime((SELECT d FROM emp_middle), '%Y-%m-%d')
