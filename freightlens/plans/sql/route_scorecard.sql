SELECT route, count(*) AS trip_count,
       avg(time_deviation) AS avg_deviation, max(time_deviation) AS max_deviation,
       avg(efficiency_ratio) AS avg_efficiency,
       count(*) FILTER (WHERE is_cutoff) AS cutoff_count,
       count(*) FILTER (WHERE time_deviation > 30) AS over_threshold,
       coalesce(avg(time_deviation) > 60, false) AS critical,
       coalesce(avg(efficiency_ratio) < 0.7, false) AS inefficient
FROM ({{trip_view}}) tv
WHERE route IS NOT NULL
GROUP BY route
