SELECT * FROM department_snapshot
