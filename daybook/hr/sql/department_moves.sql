SELECT employee_id, CAST(ds AS DATE) AS ds, p_department AS from_department, department AS to_department
FROM (SELECT *, lag(first_name) OVER w AS p_first_name, lag(last_name) OVER w AS p_last_name, lag(email) OVER w AS p_email, lag(phone_number) OVER w AS p_phone_number, lag(job_title) OVER w AS p_job_title, lag(department) OVER w AS p_department, lag(salary) OVER w AS p_salary, lag(hire_date) OVER w AS p_hire_date, lag(address) OVER w AS p_address, lag(ds) OVER w AS p_ds, lag(ds_deleted) OVER w AS p_ds_deleted, lag(ds_first) OVER w AS p_ds_first FROM employee_history_backfill WINDOW w AS (PARTITION BY employee_id ORDER BY ds)) p WHERE ds_deleted IS NULL AND ds_first <> ds AND department IS DISTINCT FROM p_department
