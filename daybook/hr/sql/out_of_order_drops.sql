SELECT a.drop_id, a.entity, a.ds, a.landed_at, max(b.ds) AS newest_ds_before
FROM extract_drops a JOIN extract_drops b ON a.entity = b.entity AND b.landed_at < a.landed_at
GROUP BY a.drop_id, a.entity, a.ds, a.landed_at
HAVING max(b.ds) > a.ds
