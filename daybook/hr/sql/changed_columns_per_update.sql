SELECT employee_id, CAST(ds AS DATE) AS ds, list_filter([CASE WHEN employee_id IS DISTINCT FROM employee_id THEN 'employee_id' END, CASE WHEN first_name IS DISTINCT FROM p_first_name THEN 'first_name' END, CASE WHEN last_name IS DISTINCT FROM p_last_name THEN 'last_name' END, CASE WHEN email IS DISTINCT FROM p_email THEN 'email' END, CASE WHEN phone_number IS DISTINCT FROM p_phone_number THEN 'phone_number' END, CASE WHEN job_title IS DISTINCT FROM p_job_title THEN 'job_title' END, CASE WHEN department IS DISTINCT FROM p_department THEN 'department' END, CASE WHEN salary IS DISTINCT FROM p_salary THEN 'salary' END, CASE WHEN hire_date IS DISTINCT FROM p_hire_date THEN 'hire_date' END, CASE WHEN address IS DISTINCT FROM p_address THEN 'address' END], lambda x: x IS NOT NULL) AS changed_columns
FROM (SELECT *, lag(first_name) OVER w AS p_first_name, lag(last_name) OVER w AS p_last_name, lag(email) OVER w AS p_email, lag(phone_number) OVER w AS p_phone_number, lag(job_title) OVER w AS p_job_title, lag(department) OVER w AS p_department, lag(salary) OVER w AS p_salary, lag(hire_date) OVER w AS p_hire_date, lag(address) OVER w AS p_address, lag(ds) OVER w AS p_ds, lag(ds_deleted) OVER w AS p_ds_deleted, lag(ds_first) OVER w AS p_ds_first FROM employee_history_backfill WINDOW w AS (PARTITION BY employee_id ORDER BY ds)) p WHERE ds_deleted IS NULL AND ds_first <> ds
