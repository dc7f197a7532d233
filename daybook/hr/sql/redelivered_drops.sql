SELECT entity, file_name, count(*) AS deliveries, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       count(*) FILTER (WHERE ok) AS accepted_deliveries
FROM (SELECT d.*, coalesce(d.header = (SELECT string_agg(source_name, ',' ORDER BY column_pos) FROM entity_columns c WHERE c.entity = d.entity), false) AS ok FROM extract_drops d) x GROUP BY entity, file_name HAVING count(*) >= 2
