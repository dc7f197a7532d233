SELECT * FROM department_history_backfill WHERE ds = strftime((SELECT d FROM dept_newest), '%Y-%m-%d')
