WITH decl AS (
  SELECT entity, list(source_name ORDER BY column_pos) AS cols FROM entity_columns GROUP BY entity
), f AS (
  SELECT d.drop_id, d.entity, d.ds, d.header, decl.cols, string_split(d.header, ',') AS fields
  FROM extract_drops d LEFT JOIN decl ON decl.entity = d.entity
)
SELECT drop_id, entity, ds,
       coalesce(array_to_string(cols, ',') = header, false) AS header_ok,
       coalesce(list_filter(fields, lambda x: NOT coalesce(list_contains(cols, x), false)), []) AS extra_columns,
       coalesce(list_filter(cols, lambda c: NOT list_contains(fields, c)), []) AS missing_columns
FROM f
