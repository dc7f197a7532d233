SELECT * FROM department_history_backfill
