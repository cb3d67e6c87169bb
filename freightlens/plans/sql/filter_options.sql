WITH tv AS ({{trip_view}}),
v AS (
  SELECT DISTINCT 'route_type' AS field, route_type AS value FROM tv WHERE route_type IS NOT NULL
  UNION SELECT DISTINCT 'source_name', source_name FROM tv WHERE source_name IS NOT NULL
  UNION SELECT DISTINCT 'dest_name', dest_name FROM tv WHERE dest_name IS NOT NULL
  UNION SELECT DISTINCT 'route', route FROM tv WHERE route IS NOT NULL
)
SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY value COLLATE "binary") AS INTEGER) AS rank FROM v
