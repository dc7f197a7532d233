WITH p AS (
  SELECT *, lag(first_name) OVER w AS p_first_name, lag(last_name) OVER w AS p_last_name,
         lag(email) OVER w AS p_email, lag(phone_number) OVER w AS p_phone_number,
         lag(job_title) OVER w AS p_job_title, lag(department) OVER w AS p_department,
         lag(salary) OVER w AS p_salary, lag(hire_date) OVER w AS p_hire_date,
         lag(address) OVER w AS p_address, lag(ds) OVER w AS p_ds, lag(ds_deleted) OVER w AS p_ds_deleted
  FROM employee_history_backfill WINDOW w AS (PARTITION BY employee_id ORDER BY ds)
)
SELECT count(*) AS log_rows,
       (SELECT count(*) FROM (SELECT employee_id, ds FROM employee_history_backfill GROUP BY ALL HAVING count(*) > 1)) AS duplicate_key_days,
       count(*) FILTER (WHERE ds_deleted IS NULL AND ds_first <> ds AND p_ds IS NOT NULL
         AND first_name IS NOT DISTINCT FROM p_first_name AND last_name IS NOT DISTINCT FROM p_last_name
         AND email IS NOT DISTINCT FROM p_email AND phone_number IS NOT DISTINCT FROM p_phone_number
         AND job_title IS NOT DISTINCT FROM p_job_title AND department IS NOT DISTINCT FROM p_department
         AND salary IS NOT DISTINCT FROM p_salary AND hire_date IS NOT DISTINCT FROM p_hire_date
         AND address IS NOT DISTINCT FROM p_address) AS noop_updates,
       count(*) FILTER (WHERE ds_deleted IS NOT NULL AND (p_ds IS NULL OR p_ds_deleted IS NOT NULL)) AS orphan_tombstones
FROM p
