SELECT department_id, name, phone_number, budget, address, strftime(ds, '%Y-%m-%d') AS ds_first, CAST(NULL AS VARCHAR) AS ds_deleted, strftime(ds, '%Y-%m-%d') AS ds FROM department_snapshot WHERE ds = (SELECT d FROM dept_newest)
