SELECT d.full_date,
       count(*) AS trip_count,
       avg(f.time_deviation) AS avg_deviation,
       count(*) FILTER (WHERE f.is_cutoff) AS cutoff_count,
       avg(f.actual_distance_to_destination) AS avg_distance
FROM fact_trips f
JOIN dim_date d ON f.date_id = d.date_id
GROUP BY d.full_date
ORDER BY d.full_date
