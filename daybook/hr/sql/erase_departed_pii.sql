WITH departed AS (SELECT employee_id FROM emp_current WHERE ds_deleted IS NOT NULL)
SELECT employee_id,
       CASE WHEN employee_id IN (SELECT employee_id FROM departed) THEN NULL ELSE first_name END AS first_name,
       CASE WHEN employee_id IN (SELECT employee_id FROM departed) THEN NULL ELSE last_name END AS last_name,
       CASE WHEN employee_id IN (SELECT employee_id FROM departed) THEN NULL ELSE email END AS email,
       CASE WHEN employee_id IN (SELECT employee_id FROM departed) THEN NULL ELSE phone_number END AS phone_number,
       job_title, department, salary, hire_date,
       CASE WHEN employee_id IN (SELECT employee_id FROM departed) THEN NULL ELSE address END AS address,
       ds_first, ds_deleted, ds
FROM employee_history_backfill
