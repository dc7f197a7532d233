WITH cal AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT min(ds) AS lo, max(ds) AS hi FROM (SELECT ds FROM emp_days UNION ALL SELECT ds FROM dept_days))
), e AS (
  SELECT c.day, h.* FROM cal c JOIN employee_history_backfill h ON h.ds <= strftime(c.day, '%Y-%m-%d')
  QUALIFY row_number() OVER (PARTITION BY c.day, h.employee_id ORDER BY h.ds DESC) = 1 AND h.ds_deleted IS NULL
), d AS (
  SELECT c.day, h.* FROM cal c JOIN department_history_backfill h ON h.ds <= strftime(c.day, '%Y-%m-%d')
  QUALIFY row_number() OVER (PARTITION BY c.day, h.department_id ORDER BY h.ds DESC) = 1 AND h.ds_deleted IS NULL
), totals AS (SELECT day, department, CAST(sum(salary) AS BIGINT) AS total_salary FROM e GROUP BY day, department)
SELECT d.day AS ds, d.name, t.total_salary, d.budget,
       CAST(t.total_salary AS DOUBLE) / NULLIF(CAST(d.budget AS DOUBLE), 0) AS salary_pct_budget
FROM d JOIN totals t ON d.day = t.day AND d.name = t.department
