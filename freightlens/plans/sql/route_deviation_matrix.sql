WITH top AS (
  SELECT * FROM ({{route_performance}}) rp ORDER BY trip_count DESC, source, destination LIMIT 20
),
s AS (SELECT DISTINCT source FROM top),
d AS (SELECT DISTINCT destination FROM top)
SELECT s.source, d.destination, coalesce(t.avg_deviation, 0.0) AS avg_deviation
FROM s, d LEFT JOIN top t ON t.source = s.source AND t.destination = d.destination
