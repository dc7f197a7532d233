WITH u AS (SELECT * FROM (SELECT *, lag(first_name) OVER w AS p_first_name, lag(last_name) OVER w AS p_last_name, lag(email) OVER w AS p_email, lag(phone_number) OVER w AS p_phone_number, lag(job_title) OVER w AS p_job_title, lag(department) OVER w AS p_department, lag(salary) OVER w AS p_salary, lag(hire_date) OVER w AS p_hire_date, lag(address) OVER w AS p_address, lag(ds) OVER w AS p_ds, lag(ds_deleted) OVER w AS p_ds_deleted, lag(ds_first) OVER w AS p_ds_first FROM employee_history_backfill WINDOW w AS (PARTITION BY employee_id ORDER BY ds)) p WHERE ds_deleted IS NULL AND ds_first <> ds)
SELECT 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS DISTINCT FROM p_first_name) AS updates, count(*) FILTER (WHERE first_name IS DISTINCT FROM p_first_name AND first_name IS NULL) AS to_null FROM u
UNION ALL
SELECT 'last_name' AS column_name, count(*) FILTER (WHERE last_name IS DISTINCT FROM p_last_name) AS updates, count(*) FILTER (WHERE last_name IS DISTINCT FROM p_last_name AND last_name IS NULL) AS to_null FROM u
UNION ALL
SELECT 'email' AS column_name, count(*) FILTER (WHERE email IS DISTINCT FROM p_email) AS updates, count(*) FILTER (WHERE email IS DISTINCT FROM p_email AND email IS NULL) AS to_null FROM u
UNION ALL
SELECT 'phone_number' AS column_name, count(*) FILTER (WHERE phone_number IS DISTINCT FROM p_phone_number) AS updates, count(*) FILTER (WHERE phone_number IS DISTINCT FROM p_phone_number AND phone_number IS NULL) AS to_null FROM u
UNION ALL
SELECT 'job_title' AS column_name, count(*) FILTER (WHERE job_title IS DISTINCT FROM p_job_title) AS updates, count(*) FILTER (WHERE job_title IS DISTINCT FROM p_job_title AND job_title IS NULL) AS to_null FROM u
UNION ALL
SELECT 'department' AS column_name, count(*) FILTER (WHERE department IS DISTINCT FROM p_department) AS updates, count(*) FILTER (WHERE department IS DISTINCT FROM p_department AND department IS NULL) AS to_null FROM u
UNION ALL
SELECT 'salary' AS column_name, count(*) FILTER (WHERE salary IS DISTINCT FROM p_salary) AS updates, count(*) FILTER (WHERE salary IS DISTINCT FROM p_salary AND salary IS NULL) AS to_null FROM u
UNION ALL
SELECT 'hire_date' AS column_name, count(*) FILTER (WHERE hire_date IS DISTINCT FROM p_hire_date) AS updates, count(*) FILTER (WHERE hire_date IS DISTINCT FROM p_hire_date AND hire_date IS NULL) AS to_null FROM u
UNION ALL
SELECT 'address' AS column_name, count(*) FILTER (WHERE address IS DISTINCT FROM p_address) AS updates, count(*) FILTER (WHERE address IS DISTINCT FROM p_address AND address IS NULL) AS to_null FROM u
