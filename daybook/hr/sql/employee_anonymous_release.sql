WITH e AS (
  SELECT employee_id, department, job_title, year(hire_date) AS hire_year, salary FROM employee_history_backfill
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY ds DESC) = 1 AND ds_deleted IS NULL
), l1 AS (SELECT *, count(*) OVER (PARTITION BY department, job_title, hire_year) AS n FROM e
), l2 AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY department, hire_year) AS n FROM l1 WHERE n < 5
), l3 AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY department) AS n FROM l2 WHERE n < 5
), l4 AS (SELECT * EXCLUDE n, count(*) OVER () AS n FROM l3 WHERE n < 5
), placed AS (
  SELECT 1 AS level, department, job_title, hire_year, salary FROM l1 WHERE n >= 5
  UNION ALL SELECT 2, department, NULL, hire_year, salary FROM l2 WHERE n >= 5
  UNION ALL SELECT 3, department, NULL, NULL, salary FROM l3 WHERE n >= 5
  UNION ALL SELECT 4, NULL, NULL, NULL, salary FROM l4 WHERE n >= 5
)
SELECT level, department, job_title, hire_year, count(*) AS employees, CASE WHEN count(salary) >= 5 THEN CAST(sum(salary) AS BIGINT) END AS total_salary
FROM placed GROUP BY level, department, job_title, hire_year
