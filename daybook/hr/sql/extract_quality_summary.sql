WITH el AS (
  SELECT drop_id, employee_id AS k,
         row(employee_id, first_name, last_name, email, phone_number, job_title, department, salary, hire_date, address) AS tup,
         (salary IS NOT NULL AND NOT coalesce(regexp_full_match(trim(salary), '[0-9]+(\.0+)?')
             AND TRY_CAST(regexp_extract(trim(salary), '^[0-9]+') AS BIGINT) IS NOT NULL, false))
         OR (hire_date IS NOT NULL AND NOT coalesce(regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(hire_date, '%Y-%m-%d') IS NOT NULL, false)) AS bad
  FROM employee_lines
), dl AS (
  SELECT drop_id, department_id AS k, row(department_id, name, phone_number, budget, address) AS tup,
         budget IS NOT NULL AND NOT coalesce(regexp_full_match(trim(budget), '[0-9]+(\.0+)?')
             AND TRY_CAST(regexp_extract(trim(budget), '^[0-9]+') AS BIGINT) IS NOT NULL, false) AS bad
  FROM department_lines
), per_drop AS (
  SELECT drop_id, count(*) AS lines, count(*) FILTER (WHERE k IS NULL) AS null_keys,
         count(*) FILTER (WHERE bad) AS bad_values, count(*) - count(DISTINCT tup) AS repeated_lines
  FROM (SELECT drop_id, k, CAST(tup AS VARCHAR) AS tup, bad FROM el UNION ALL SELECT drop_id, k, CAST(tup AS VARCHAR), bad FROM dl)
  GROUP BY drop_id
), conf AS (
  SELECT drop_id, count(*) AS conflicting_keys FROM (
    SELECT drop_id, k FROM el WHERE k IS NOT NULL GROUP BY drop_id, k HAVING count(DISTINCT tup) > 1
    UNION ALL
    SELECT drop_id, k FROM dl WHERE k IS NOT NULL GROUP BY drop_id, k HAVING count(DISTINCT tup) > 1
  ) GROUP BY drop_id
)
SELECT d.drop_id, d.entity, d.ds,
       coalesce(d.header = (SELECT string_agg(source_name, ',' ORDER BY column_pos) FROM entity_columns c WHERE c.entity = d.entity), false) AS accepted,
       coalesce(p.lines, 0) AS lines, coalesce(p.null_keys, 0) AS null_keys, coalesce(p.bad_values, 0) AS bad_values,
       coalesce(p.repeated_lines, 0) AS repeated_lines, coalesce(c.conflicting_keys, 0) AS conflicting_keys
FROM extract_drops d LEFT JOIN per_drop p ON p.drop_id = d.drop_id LEFT JOIN conf c ON c.drop_id = d.drop_id
