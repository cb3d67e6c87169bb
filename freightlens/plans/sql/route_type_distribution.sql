WITH c AS (
  SELECT route_type, count(*) AS trip_count FROM ({{trip_view}}) tv
  WHERE route_type IS NOT NULL GROUP BY route_type
)
SELECT route_type, trip_count, 100.0 * trip_count / sum(trip_count) OVER () AS share_pct
FROM c ORDER BY trip_count DESC, route_type
