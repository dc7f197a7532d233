WITH p AS (
  SELECT *, lag(budget) OVER (PARTITION BY department_id ORDER BY ds) AS p_budget FROM department_history_backfill
), m AS (
  SELECT *, (ds_deleted IS NULL AND (ds_first = ds OR budget IS DISTINCT FROM p_budget)) AS start
  FROM p WHERE ds_deleted IS NOT NULL OR ds_first = ds OR budget IS DISTINCT FROM p_budget
), n AS (SELECT *, lead(ds) OVER (PARTITION BY department_id ORDER BY ds) AS n_ds FROM m)
SELECT department_id, name, budget, CAST(ds AS DATE) AS valid_from, CAST(n_ds AS DATE) AS valid_to
FROM n WHERE start
