WITH k AS (
  SELECT CAST(ds AS DATE) AS day,
         count(*) FILTER (WHERE ds_deleted IS NULL AND ds_first = ds) AS inserts,
         count(*) FILTER (WHERE ds_deleted IS NULL AND ds_first <> ds) AS updates,
         count(*) FILTER (WHERE ds_deleted IS NOT NULL) AS tombstones
  FROM department_history_backfill GROUP BY ds
), s AS (SELECT ds AS day, count(*) AS snapshot_rows FROM department_snapshot GROUP BY ds)
SELECT d.ds, coalesce(s.snapshot_rows, 0) AS snapshot_rows, coalesce(k.inserts, 0) AS inserts,
       coalesce(k.updates, 0) AS updates, coalesce(k.tombstones, 0) AS tombstones
FROM dept_days d LEFT JOIN s ON s.day = d.ds LEFT JOIN k ON k.day = d.ds
