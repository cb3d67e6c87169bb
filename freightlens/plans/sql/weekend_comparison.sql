SELECT CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS period,
       count(*) AS trip_count,
       round_even(avg(time_deviation) * 100, 0) / 100 + 0.0 AS avg_deviation,
       round_even(avg(actual_time) * 100, 0) / 100 + 0.0 AS avg_actual_time,
       count(*) FILTER (WHERE is_cutoff) AS cutoff_count
FROM ({{trip_view}}) tv
WHERE is_weekend IS NOT NULL
GROUP BY is_weekend
ORDER BY period
