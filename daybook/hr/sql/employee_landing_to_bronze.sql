SELECT employee_id, first_name, last_name, email, phone_number, job_title, department, salary, hire_date, address, strftime(ds, '%Y-%m-%d') AS ds_first, CAST(NULL AS VARCHAR) AS ds_deleted, strftime(ds, '%Y-%m-%d') AS ds FROM employee_snapshot WHERE ds = (SELECT d FROM emp_newest)
