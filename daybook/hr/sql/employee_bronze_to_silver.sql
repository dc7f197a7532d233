SELECT * FROM employee_history_backfill WHERE ds = strftime((SELECT d FROM emp_newest), '%Y-%m-%d')
