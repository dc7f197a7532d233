-- Each log row holds from its day until the key's next row. Salaries enter and
-- leave their department's total on these days, so the total is a running sum over
-- the days on which it changes, however many people a department has.
WITH pay AS (
  SELECT department AS name, salary, ds_deleted, to_date(ds) AS starts,
         to_date(lead(ds) OVER (PARTITION BY employee_id ORDER BY ds)) AS ends
  FROM employee
), steps AS (
  SELECT name, day, sum(salary) AS change, sum(people) AS people
  FROM (
    SELECT name, starts AS day, salary, 1 AS people FROM pay
    WHERE ds_deleted IS NULL AND name IS NOT NULL AND salary IS NOT NULL
    UNION ALL
    SELECT name, ends, -salary, -1 FROM pay
    WHERE ds_deleted IS NULL AND name IS NOT NULL AND salary IS NOT NULL AND ends IS NOT NULL
  )
  GROUP BY name, day
), totals AS (
  SELECT name, day AS starts, coalesce(lead(day) OVER by_day, date_add(:last_day, 1)) AS ends,
         sum(change) OVER by_day AS total, sum(people) OVER by_day AS people
  FROM steps
  WINDOW by_day AS (PARTITION BY name ORDER BY day)
), budgets AS (
  SELECT department_id, name, budget, ds_deleted, to_date(ds) AS starts,
         coalesce(to_date(lead(ds) OVER (PARTITION BY department_id ORDER BY ds)), date_add(:last_day, 1)) AS ends
  FROM department
), over_budget AS (
  SELECT b.department_id, b.name, greatest(b.starts, t.starts) AS starts, least(b.ends, t.ends) AS ends,
         t.total - b.budget AS excess
  FROM budgets b JOIN totals t ON b.name = t.name AND b.starts < t.ends AND t.starts < b.ends
  WHERE b.ds_deleted IS NULL AND t.people > 0 AND t.total > b.budget
), numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY department_id ORDER BY starts) AS period
  FROM (
    SELECT *, if(starts = lag(ends) OVER (PARTITION BY department_id ORDER BY starts), 0, 1) AS fresh
    FROM over_budget
  )
)
SELECT department_id,
       max_by(name, starts) AS name,
       min(starts) AS first_day,
       date_sub(max(ends), 1) AS last_day,
       max(excess) AS max_excess,
       min_by(starts, struct(-excess, starts)) AS worst_day,
       date_sub(max(ends), 1) = :last_day AS ongoing
FROM numbered
WHERE starts >= :first_day
GROUP BY department_id, period
