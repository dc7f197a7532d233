SELECT drop_id, line_no, ds, employee_id, first_name, last_name, email, phone_number, job_title, department, salary, hire_date, address, bad_columns FROM emp_typed_flags
