SELECT employee_id, first_name, last_name, email, phone_number, job_title, department, salary, hire_date, address, CAST(ds AS DATE) AS valid_from, CAST(n_ds AS DATE) AS valid_to
FROM (SELECT *, lead(ds) OVER (PARTITION BY employee_id ORDER BY ds) AS n_ds FROM employee_history_backfill)
WHERE ds_deleted IS NULL
