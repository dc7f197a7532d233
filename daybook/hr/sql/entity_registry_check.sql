WITH n AS (SELECT entity, name, count(*) AS k FROM entity_columns GROUP BY entity, name),
dup AS (SELECT entity, count(*) FILTER (WHERE k > 1) AS duplicate_names FROM n GROUP BY entity),
g AS (
  SELECT entity, count(*) AS column_count, count(*) FILTER (WHERE primary_key) AS key_columns,
         min(column_pos) AS lo, max(column_pos) AS hi, count(DISTINCT column_pos) AS positions,
         count(*) FILTER (WHERE source_name IS DISTINCT FROM name) AS renamed
  FROM entity_columns GROUP BY entity
)
SELECT g.entity, g.column_count, g.key_columns, dup.duplicate_names,
       NOT (lo = 1 AND hi = column_count AND positions = column_count) AS position_gaps, g.renamed,
       key_columns = 1 AND dup.duplicate_names = 0 AND (lo = 1 AND hi = column_count AND positions = column_count) AS valid
FROM g JOIN dup ON dup.entity = g.entity
