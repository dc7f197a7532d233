WITH e AS (
  SELECT *, CAST(ds AS DATE) AS f, coalesce(CAST(lead(ds) OVER (PARTITION BY employee_id ORDER BY ds) AS DATE), DATE '9999-12-31') AS t
  FROM employee_history_backfill QUALIFY ds_deleted IS NULL
), d AS (
  SELECT *, CAST(ds AS DATE) AS f, coalesce(CAST(lead(ds) OVER (PARTITION BY department_id ORDER BY ds) AS DATE), DATE '9999-12-31') AS t
  FROM department_history_backfill QUALIFY ds_deleted IS NULL
), pairs AS (
  SELECT e.employee_id, e.department, e.salary, d.department_id, d.budget, greatest(e.f, d.f) AS f, least(e.t, d.t) AS t, e.f AS ef, e.t AS et
  FROM e JOIN d ON e.department = d.name AND e.f < d.t AND d.f < e.t
), calendar AS (
  -- one row per day of each employee version without any department; open ends count as one last day
  SELECT e.employee_id, e.department, e.salary, e.f AS ef, e.t AS et, CAST(u.day AS DATE) AS day
  FROM e, unnest(generate_series(e.f, CASE WHEN e.t = DATE '9999-12-31' THEN (SELECT d FROM any_newest) ELSE e.t - 1 END, INTERVAL 1 DAY)) AS u(day)
), bare AS (
  SELECT c.* FROM calendar c WHERE NOT EXISTS (
    SELECT 1 FROM pairs p WHERE p.employee_id = c.employee_id AND p.ef = c.ef AND p.f <= c.day AND c.day < p.t)
), islands AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY employee_id, ef ORDER BY day) AS INTEGER) AS island FROM bare
)
SELECT employee_id, department, salary, department_id, budget, f AS valid_from, nullif(t, DATE '9999-12-31') AS valid_to FROM pairs
UNION ALL
SELECT employee_id, department, salary, NULL, NULL, min(day),
       CASE WHEN et = DATE '9999-12-31' AND max(day) = (SELECT d FROM any_newest) THEN NULL ELSE max(day) + 1 END
FROM islands GROUP BY employee_id, department, salary, ef, et, island
