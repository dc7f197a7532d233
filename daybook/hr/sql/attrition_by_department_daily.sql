WITH p AS (SELECT *, lag(department) OVER (PARTITION BY employee_id ORDER BY ds) AS prev_dept FROM employee_history_backfill),
ev AS (
  SELECT ds, department AS dept, 'joined' AS k FROM p WHERE ds_deleted IS NULL AND ds_first = ds
  UNION ALL SELECT ds, department, 'departed' FROM p WHERE ds_deleted IS NOT NULL
  UNION ALL SELECT ds, department, 'moved_in' FROM p WHERE ds_deleted IS NULL AND ds_first <> ds AND department IS DISTINCT FROM prev_dept
  UNION ALL SELECT ds, prev_dept, 'moved_out' FROM p WHERE ds_deleted IS NULL AND ds_first <> ds AND department IS DISTINCT FROM prev_dept
)
SELECT CAST(ds AS DATE) AS ds, dept AS department,
       count(*) FILTER (WHERE k = 'joined') AS joined, count(*) FILTER (WHERE k = 'departed') AS departed,
       count(*) FILTER (WHERE k = 'moved_in') AS moved_in, count(*) FILTER (WHERE k = 'moved_out') AS moved_out
FROM ev GROUP BY ds, dept
