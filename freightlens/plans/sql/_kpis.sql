count(*) AS total_trips,
100.0 * count(*) FILTER (WHERE is_cutoff = false) / count(*) AS on_time_pct,
count(*) FILTER (WHERE is_cutoff) AS cutoff_count,
avg(time_deviation) AS avg_deviation,
coalesce(100.0 * avg(efficiency_ratio), 0.0) AS efficiency_pct,
100.0 * count(*) FILTER (WHERE is_cutoff = false) / count(*) - 95 AS on_time_gap,
CASE WHEN coalesce(100.0 * avg(efficiency_ratio), 0.0) <> 0
     THEN coalesce(100.0 * avg(efficiency_ratio), 0.0) - 100 END AS efficiency_gap
