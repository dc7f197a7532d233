SELECT employee_id, first_name, last_name, email, phone_number, job_title, department, salary, hire_date, address FROM employee_snapshot WHERE ds = (SELECT d FROM emp_newest)
