WITH cal AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT min(ds) AS lo, max(ds) AS hi FROM (SELECT ds FROM emp_days UNION ALL SELECT ds FROM dept_days))
), e AS (
  SELECT c.day, h.* FROM cal c JOIN employee_history_backfill h ON h.ds <= strftime(c.day, '%Y-%m-%d')
  QUALIFY row_number() OVER (PARTITION BY c.day, h.employee_id ORDER BY h.ds DESC) = 1 AND h.ds_deleted IS NULL
), d AS (
  SELECT c.day, h.* FROM cal c JOIN department_history_backfill h ON h.ds <= strftime(c.day, '%Y-%m-%d')
  QUALIFY row_number() OVER (PARTITION BY c.day, h.department_id ORDER BY h.ds DESC) = 1 AND h.ds_deleted IS NULL
), totals AS (SELECT day, department, sum(salary) AS salary FROM e GROUP BY day, department
), running AS (
  SELECT d.day AS ds, d.department_id, d.name, count(*) OVER w AS days,
         CAST(coalesce(sum(t.salary) OVER w, 0) AS BIGINT) AS salary_days, CAST(coalesce(sum(d.budget) OVER w, 0) AS BIGINT) AS budget_days
  FROM d LEFT JOIN totals t ON t.day = d.day AND t.department = d.name
  WINDOW w AS (PARTITION BY d.department_id ORDER BY d.day)
)
SELECT *, CAST(salary_days AS DOUBLE) / nullif(CAST(budget_days AS DOUBLE), 0) AS cost_share FROM running
