WITH f AS ({{flagged_feed}}),
acc AS (SELECT * FROM f WHERE reason IS NULL),
firsts AS (
  SELECT trip_uuid, source_name || ' → ' || destination_name AS route, time_deviation, is_cutoff
  FROM acc
  QUALIFY row_number() OVER (PARTITION BY trip_uuid ORDER BY ingest_seq) = 1
),
trips AS (
  SELECT route, time_deviation, is_cutoff FROM ({{trip_view}}) tv
  UNION ALL
  SELECT route, time_deviation, is_cutoff FROM firsts
  WHERE NOT EXISTS (SELECT 1 FROM fact_trips ft WHERE ft.trip_uuid = firsts.trip_uuid)
)
SELECT route, count(*) AS trip_count,
       round_even(avg(time_deviation) * 100, 0) / 100 + 0.0 AS avg_deviation,
       count(*) FILTER (WHERE is_cutoff) AS cutoff_count
FROM trips
WHERE route IS NOT NULL
GROUP BY route
ORDER BY trip_count DESC, route
LIMIT 10
