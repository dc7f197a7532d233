SELECT * FROM employee_history_backfill
