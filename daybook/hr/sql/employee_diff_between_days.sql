WITH a AS (SELECT * FROM employee_history_backfill WHERE ds <= strftime((SELECT min(ds) FROM emp_days), '%Y-%m-%d') QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY ds DESC) = 1 AND ds_deleted IS NULL),
b AS (SELECT * FROM employee_history_backfill WHERE ds <= strftime((SELECT d FROM emp_newest), '%Y-%m-%d') QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY ds DESC) = 1 AND ds_deleted IS NULL),
j AS (
  SELECT a.employee_id AS a_id, b.employee_id AS b_id,
         CASE WHEN b.employee_id IS NOT NULL THEN b.employee_id ELSE a.employee_id END AS employee_id,
         CASE WHEN b.employee_id IS NOT NULL THEN b.first_name ELSE a.first_name END AS first_name,
         CASE WHEN b.employee_id IS NOT NULL THEN b.last_name ELSE a.last_name END AS last_name,
         CASE WHEN b.employee_id IS NOT NULL THEN b.email ELSE a.email END AS email,
         CASE WHEN b.employee_id IS NOT NULL THEN b.phone_number ELSE a.phone_number END AS phone_number,
         CASE WHEN b.employee_id IS NOT NULL THEN b.job_title ELSE a.job_title END AS job_title,
         CASE WHEN b.employee_id IS NOT NULL THEN b.department ELSE a.department END AS department,
         CASE WHEN b.employee_id IS NOT NULL THEN b.salary ELSE a.salary END AS salary,
         CASE WHEN b.employee_id IS NOT NULL THEN b.hire_date ELSE a.hire_date END AS hire_date,
         CASE WHEN b.employee_id IS NOT NULL THEN b.address ELSE a.address END AS address,
         list_filter([
           CASE WHEN a.employee_id IS DISTINCT FROM b.employee_id THEN 'employee_id' END,
           CASE WHEN a.first_name IS DISTINCT FROM b.first_name THEN 'first_name' END,
           CASE WHEN a.last_name IS DISTINCT FROM b.last_name THEN 'last_name' END,
           CASE WHEN a.email IS DISTINCT FROM b.email THEN 'email' END,
           CASE WHEN a.phone_number IS DISTINCT FROM b.phone_number THEN 'phone_number' END,
           CASE WHEN a.job_title IS DISTINCT FROM b.job_title THEN 'job_title' END,
           CASE WHEN a.department IS DISTINCT FROM b.department THEN 'department' END,
           CASE WHEN a.salary IS DISTINCT FROM b.salary THEN 'salary' END,
           CASE WHEN a.hire_date IS DISTINCT FROM b.hire_date THEN 'hire_date' END,
           CASE WHEN a.address IS DISTINCT FROM b.address THEN 'address' END], lambda x: x IS NOT NULL) AS diff
  FROM a FULL OUTER JOIN b ON a.employee_id = b.employee_id
)
SELECT employee_id, first_name, last_name, email, phone_number, job_title, department, salary, hire_date, address,
       CASE WHEN a_id IS NULL THEN 'added' WHEN b_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN a_id IS NOT NULL AND b_id IS NOT NULL THEN diff
            ELSE ['employee_id', 'first_name', 'last_name', 'email', 'phone_number', 'job_title', 'department', 'salary', 'hire_date', 'address'] END AS changed_columns
FROM j WHERE a_id IS NULL OR b_id IS NULL OR len(diff) > 0
