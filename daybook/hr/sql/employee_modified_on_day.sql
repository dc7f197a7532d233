WITH b AS (SELECT * FROM employee_history_backfill WHERE ds <= strftime((SELECT d - 1 FROM emp_newest), '%Y-%m-%d') QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY ds DESC) = 1 AND ds_deleted IS NULL),
s AS (SELECT * FROM employee_snapshot WHERE ds = (SELECT d FROM emp_newest))
SELECT s.employee_id, s.first_name, s.last_name, s.email, s.phone_number, s.job_title, s.department,
       s.salary, s.hire_date, s.address, b.ds_first, CAST(NULL AS VARCHAR) AS ds_deleted,
       strftime(s.ds, '%Y-%m-%d') AS ds
FROM s JOIN b ON s.employee_id = b.employee_id
WHERE (s.first_name, s.last_name, s.email, s.phone_number, s.job_title, s.department, s.salary, s.hire_date, s.address)
      IS DISTINCT FROM (b.first_name, b.last_name, b.email, b.phone_number, b.job_title, b.department, b.salary, b.hire_date, b.address)
