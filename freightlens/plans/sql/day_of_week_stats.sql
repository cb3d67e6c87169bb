SELECT day_of_week, count(*) AS trip_count,
       round_even(avg(time_deviation) * 100, 0) / 100 + 0.0 AS avg_deviation,
       count(*) FILTER (WHERE is_cutoff) AS cutoff_count
FROM ({{trip_view}}) tv
WHERE day_of_week IS NOT NULL
GROUP BY day_of_week
ORDER BY list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], day_of_week), day_of_week
