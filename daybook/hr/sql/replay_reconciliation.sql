WITH st AS (
  SELECT d.ds AS day, h.* FROM emp_days d JOIN employee_history_backfill h ON h.ds <= strftime(d.ds, '%Y-%m-%d')
  QUALIFY row_number() OVER (PARTITION BY d.ds, h.employee_id ORDER BY h.ds DESC) = 1 AND h.ds_deleted IS NULL
), j AS (
  SELECT coalesce(s.ds, st.day) AS day, s.employee_id AS s_id, st.employee_id AS r_id,
         (s.first_name, s.last_name, s.email, s.phone_number, s.job_title, s.department, s.salary, s.hire_date, s.address)
           IS DISTINCT FROM (st.first_name, st.last_name, st.email, st.phone_number, st.job_title, st.department, st.salary, st.hire_date, st.address) AS differ
  FROM employee_snapshot s FULL OUTER JOIN st ON s.ds = st.day AND s.employee_id = st.employee_id
), c AS (
  SELECT day, count(s_id) AS snapshot_rows, count(r_id) AS state_rows,
         count(*) FILTER (WHERE r_id IS NULL) AS missing_keys, count(*) FILTER (WHERE s_id IS NULL) AS extra_keys,
         count(*) FILTER (WHERE s_id IS NOT NULL AND r_id IS NOT NULL AND differ) AS differing_keys
  FROM j GROUP BY day
)
SELECT d.ds, coalesce(snapshot_rows, 0) AS snapshot_rows, coalesce(state_rows, 0) AS state_rows,
       coalesce(missing_keys, 0) AS missing_keys, coalesce(extra_keys, 0) AS extra_keys,
       coalesce(differing_keys, 0) AS differing_keys
FROM emp_days d LEFT JOIN c ON c.day = d.ds
