WITH e AS (SELECT * FROM employee_history_backfill WHERE ds <= strftime((SELECT d FROM any_newest), '%Y-%m-%d') QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY ds DESC) = 1 AND ds_deleted IS NULL), d AS (SELECT * FROM department_history_backfill WHERE ds <= strftime((SELECT d FROM any_newest), '%Y-%m-%d') QUALIFY row_number() OVER (PARTITION BY department_id ORDER BY ds DESC) = 1 AND ds_deleted IS NULL)
SELECT department_id, name, phone_number, budget, address FROM d
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.department = d.name)
