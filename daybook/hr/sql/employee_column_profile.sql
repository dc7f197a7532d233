WITH u AS (
  SELECT ds, column_name, value FROM employee_lines
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (employee_id, first_name, last_name, email, phone_number,
                                                    job_title, department, salary, hire_date, address))
)
SELECT ds, column_name, count(*) AS lines, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value IS NOT NULL AND regexp_full_match(value, '\s*')) AS blanks,
       count(DISTINCT value) AS distinct_values, CAST(max(length(value)) AS INTEGER) AS max_length
FROM u GROUP BY ds, column_name
