SELECT department_id, name, phone_number, budget, address, ds_first, ds_deleted, ds FROM (SELECT * FROM department_history_backfill WHERE ds <= strftime((SELECT d FROM dept_newest), '%Y-%m-%d') QUALIFY row_number() OVER (PARTITION BY department_id ORDER BY ds DESC) = 1 AND ds_deleted IS NULL)
