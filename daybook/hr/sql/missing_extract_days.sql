WITH p AS (SELECT entity, min(ds) AS lo, max(ds) AS hi FROM extract_drops GROUP BY entity),
cal AS (SELECT entity, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM p),
x AS (SELECT d.*, coalesce(d.header = (SELECT string_agg(source_name, ',' ORDER BY column_pos) FROM entity_columns c WHERE c.entity = d.entity), false) AS ok FROM extract_drops d)
SELECT cal.entity, cal.day AS missing_day,
       (SELECT count(*) FROM x WHERE x.entity = cal.entity AND x.ds = cal.day AND NOT x.ok) AS rejected_drops
FROM cal WHERE NOT EXISTS (SELECT 1 FROM x WHERE x.entity = cal.entity AND x.ds = cal.day AND x.ok)
