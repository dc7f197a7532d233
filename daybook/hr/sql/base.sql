-- Reference definitions in DuckDB SQL over the landing tables, used to check
-- the Spark queries. Written independently of the Spark plans: snapshots by
-- DISTINCT and a window count, the change log from a key-by-day grid.
emp_header AS (
  SELECT string_agg(source_name, ',' ORDER BY column_pos) AS header
  FROM entity_columns WHERE entity = 'employee'
),
emp_drops AS (
  SELECT d.* FROM extract_drops d, emp_header h
  WHERE d.entity = 'employee' AND d.header = h.header
),
emp_typed AS (
  SELECT l.drop_id, l.line_no, l.ds, l.employee_id, l.first_name, l.last_name, l.email,
         l.phone_number, l.job_title, l.department,
         CASE WHEN regexp_full_match(trim(l.salary), '[0-9]+(\.0+)?')
              THEN TRY_CAST(regexp_extract(trim(l.salary), '^[0-9]+') AS BIGINT) END AS salary,
         CASE WHEN regexp_full_match(l.hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(l.hire_date, '%Y-%m-%d') AS DATE) END AS hire_date,
         l.address, l.salary AS salary_text, l.hire_date AS hire_date_text
  FROM employee_lines l WHERE l.drop_id IN (SELECT drop_id FROM emp_drops)
),
emp_typed_flags AS (
  SELECT *,
         list_filter([CASE WHEN salary_text IS NOT NULL AND salary IS NULL THEN 'salary' END,
                      CASE WHEN hire_date_text IS NOT NULL AND hire_date IS NULL THEN 'hire_date' END],
                     lambda x: x IS NOT NULL) AS bad_columns
  FROM emp_typed
),
emp_valid AS (
  SELECT * FROM emp_typed_flags WHERE employee_id IS NOT NULL AND len(bad_columns) = 0
),
emp_versions AS (
  SELECT DISTINCT ds, employee_id, first_name, last_name, email, phone_number, job_title,
         department, salary, hire_date, address
  FROM emp_valid
),
employee_snapshot AS (
  SELECT employee_id, first_name, last_name, email, phone_number, job_title, department,
         salary, hire_date, address, ds
  FROM emp_versions
  QUALIFY count(*) OVER (PARTITION BY ds, employee_id) = 1
),
emp_days AS (
  SELECT ds, row_number() OVER (ORDER BY ds) AS ord FROM (SELECT DISTINCT ds FROM emp_drops)
),
emp_grid AS (
  SELECT k.employee_id, d.ds, d.ord, s.employee_id IS NOT NULL AS present,
         s.first_name, s.last_name, s.email, s.phone_number, s.job_title, s.department,
         s.salary, s.hire_date, s.address
  FROM (SELECT DISTINCT employee_id FROM employee_snapshot) k
  CROSS JOIN emp_days d
  LEFT JOIN employee_snapshot s ON s.employee_id = k.employee_id AND s.ds = d.ds
),
emp_grid_lag AS (
  SELECT g.*,
         coalesce(lag(present) OVER w, false) AS was_present,
         lag(first_name) OVER w AS p_first_name, lag(last_name) OVER w AS p_last_name,
         lag(email) OVER w AS p_email, lag(phone_number) OVER w AS p_phone_number,
         lag(job_title) OVER w AS p_job_title, lag(department) OVER w AS p_department,
         lag(salary) OVER w AS p_salary, lag(hire_date) OVER w AS p_hire_date,
         lag(address) OVER w AS p_address
  FROM emp_grid g
  WINDOW w AS (PARTITION BY employee_id ORDER BY ord)
),
emp_grid_runs AS (
  SELECT *,
         max(CASE WHEN present AND NOT was_present THEN ds END)
           OVER (PARTITION BY employee_id ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS run_start
  FROM emp_grid_lag
),
employee_history_backfill AS (
  SELECT employee_id, first_name, last_name, email, phone_number, job_title, department,
         salary, hire_date, address,
         strftime(run_start, '%Y-%m-%d') AS ds_first, CAST(NULL AS VARCHAR) AS ds_deleted,
         strftime(ds, '%Y-%m-%d') AS ds
  FROM emp_grid_runs
  WHERE present AND (NOT was_present
     OR first_name IS DISTINCT FROM p_first_name OR last_name IS DISTINCT FROM p_last_name
     OR email IS DISTINCT FROM p_email OR phone_number IS DISTINCT FROM p_phone_number
     OR job_title IS DISTINCT FROM p_job_title OR department IS DISTINCT FROM p_department
     OR salary IS DISTINCT FROM p_salary OR hire_date IS DISTINCT FROM p_hire_date
     OR address IS DISTINCT FROM p_address)
  UNION ALL
  SELECT employee_id, p_first_name, p_last_name, p_email, p_phone_number, p_job_title,
         p_department, p_salary, p_hire_date, p_address,
         strftime(run_start, '%Y-%m-%d'), strftime(ds, '%Y-%m-%d'), strftime(ds, '%Y-%m-%d')
  FROM emp_grid_runs
  WHERE NOT present AND was_present
),
dept_header AS (
  SELECT string_agg(source_name, ',' ORDER BY column_pos) AS header
  FROM entity_columns WHERE entity = 'department'
),
dept_drops AS (
  SELECT d.* FROM extract_drops d, dept_header h
  WHERE d.entity = 'department' AND d.header = h.header
),
dept_typed AS (
  SELECT l.drop_id, l.line_no, l.ds, l.department_id, l.name, l.phone_number,
         CASE WHEN regexp_full_match(trim(l.budget), '[0-9]+(\.0+)?')
              THEN TRY_CAST(regexp_extract(trim(l.budget), '^[0-9]+') AS BIGINT) END AS budget,
         l.address, l.budget AS budget_text
  FROM department_lines l WHERE l.drop_id IN (SELECT drop_id FROM dept_drops)
),
dept_valid AS (
  SELECT * FROM dept_typed
  WHERE department_id IS NOT NULL AND NOT (budget_text IS NOT NULL AND budget IS NULL)
),
dept_versions AS (
  SELECT DISTINCT ds, department_id, name, phone_number, budget, address FROM dept_valid
),
department_snapshot AS (
  SELECT department_id, name, phone_number, budget, address, ds
  FROM dept_versions
  QUALIFY count(*) OVER (PARTITION BY ds, department_id) = 1
),
dept_days AS (
  SELECT ds, row_number() OVER (ORDER BY ds) AS ord FROM (SELECT DISTINCT ds FROM dept_drops)
),
dept_grid AS (
  SELECT k.department_id, d.ds, d.ord, s.department_id IS NOT NULL AS present,
         s.name, s.phone_number, s.budget, s.address
  FROM (SELECT DISTINCT department_id FROM department_snapshot) k
  CROSS JOIN dept_days d
  LEFT JOIN department_snapshot s ON s.department_id = k.department_id AND s.ds = d.ds
),
dept_grid_lag AS (
  SELECT g.*,
         coalesce(lag(present) OVER w, false) AS was_present,
         lag(name) OVER w AS p_name, lag(phone_number) OVER w AS p_phone_number,
         lag(budget) OVER w AS p_budget, lag(address) OVER w AS p_address
  FROM dept_grid g
  WINDOW w AS (PARTITION BY department_id ORDER BY ord)
),
dept_grid_runs AS (
  SELECT *,
         max(CASE WHEN present AND NOT was_present THEN ds END)
           OVER (PARTITION BY department_id ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS run_start
  FROM dept_grid_lag
),
department_history_backfill AS (
  SELECT department_id, name, phone_number, budget, address,
         strftime(run_start, '%Y-%m-%d') AS ds_first, CAST(NULL AS VARCHAR) AS ds_deleted,
         strftime(ds, '%Y-%m-%d') AS ds
  FROM dept_grid_runs
  WHERE present AND (NOT was_present
     OR name IS DISTINCT FROM p_name OR phone_number IS DISTINCT FROM p_phone_number
     OR budget IS DISTINCT FROM p_budget OR address IS DISTINCT FROM p_address)
  UNION ALL
  SELECT department_id, p_name, p_phone_number, p_budget, p_address,
         strftime(run_start, '%Y-%m-%d'), strftime(ds, '%Y-%m-%d'), strftime(ds, '%Y-%m-%d')
  FROM dept_grid_runs
  WHERE NOT present AND was_present
),
emp_newest AS (SELECT max(ds) AS d FROM emp_days),
emp_middle AS (SELECT min(ds) + CAST((max(ds) - min(ds)) // 2 AS INTEGER) AS d FROM emp_days),
dept_newest AS (SELECT max(ds) AS d FROM dept_days),
dept_middle AS (SELECT min(ds) + CAST((max(ds) - min(ds)) // 2 AS INTEGER) AS d FROM dept_days),
any_newest AS (SELECT greatest((SELECT d FROM emp_newest), (SELECT d FROM dept_newest)) AS d),
emp_current AS (
  SELECT * FROM employee_history_backfill
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY ds DESC) = 1
),
dept_current AS (
  SELECT * FROM department_history_backfill
  QUALIFY row_number() OVER (PARTITION BY department_id ORDER BY ds DESC) = 1
)
