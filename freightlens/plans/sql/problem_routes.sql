SELECT route, count(*) AS violation_count,
       round_even(avg(time_deviation) * 100, 0) / 100 + 0.0 AS avg_deviation,
       round_even(max(time_deviation) * 100, 0) / 100 + 0.0 AS max_deviation,
       count(*) FILTER (WHERE is_cutoff) AS cutoff_count
FROM ({{trip_view}}) tv
WHERE time_deviation > 30 AND route IS NOT NULL
GROUP BY route
ORDER BY violation_count DESC, route
LIMIT 10
