SELECT * FROM employee_snapshot
