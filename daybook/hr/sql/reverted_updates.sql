WITH p2 AS (
  SELECT *, lag(first_name, 2) OVER w AS q_first_name, lag(last_name, 2) OVER w AS q_last_name,
         lag(email, 2) OVER w AS q_email, lag(phone_number, 2) OVER w AS q_phone_number,
         lag(job_title, 2) OVER w AS q_job_title, lag(department, 2) OVER w AS q_department,
         lag(salary, 2) OVER w AS q_salary, lag(hire_date, 2) OVER w AS q_hire_date,
         lag(address, 2) OVER w AS q_address, lag(ds, 2) OVER w AS q_ds
  FROM (SELECT *, lag(first_name) OVER w AS p_first_name, lag(last_name) OVER w AS p_last_name, lag(email) OVER w AS p_email, lag(phone_number) OVER w AS p_phone_number, lag(job_title) OVER w AS p_job_title, lag(department) OVER w AS p_department, lag(salary) OVER w AS p_salary, lag(hire_date) OVER w AS p_hire_date, lag(address) OVER w AS p_address, lag(ds) OVER w AS p_ds, lag(ds_deleted) OVER w AS p_ds_deleted, lag(ds_first) OVER w AS p_ds_first FROM employee_history_backfill WINDOW w AS (PARTITION BY employee_id ORDER BY ds)) p WINDOW w AS (PARTITION BY employee_id ORDER BY ds)
)
SELECT employee_id, CAST(ds AS DATE) AS ds, CAST(p_ds AS DATE) AS reverted_ds
FROM p2
WHERE ds_deleted IS NULL AND ds_first <> ds AND p_ds_deleted IS NULL AND p_ds_first <> p_ds AND q_ds IS NOT NULL
  AND first_name IS NOT DISTINCT FROM q_first_name AND last_name IS NOT DISTINCT FROM q_last_name
  AND email IS NOT DISTINCT FROM q_email AND phone_number IS NOT DISTINCT FROM q_phone_number
  AND job_title IS NOT DISTINCT FROM q_job_title AND department IS NOT DISTINCT FROM q_department
  AND salary IS NOT DISTINCT FROM q_salary AND hire_date IS NOT DISTINCT FROM q_hire_date
  AND address IS NOT DISTINCT FROM q_address
