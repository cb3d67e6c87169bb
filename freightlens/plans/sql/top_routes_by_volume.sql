SELECT route, count(*) AS trip_count,
       round_even(avg(time_deviation) * 100, 0) / 100 + 0.0 AS avg_deviation,
       count(*) FILTER (WHERE is_cutoff) AS cutoff_count
FROM ({{trip_view}}) tv
WHERE route IS NOT NULL
GROUP BY route
ORDER BY trip_count DESC, route
LIMIT 10
