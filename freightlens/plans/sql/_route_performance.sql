SELECT src.center_name AS source, dst.center_name AS destination,
       count(*) AS trip_count,
       avg(f.time_deviation) AS avg_deviation,
       avg(f.actual_time) AS avg_actual_time,
       avg(f.osrm_time) AS avg_predicted_time,
       count(*) FILTER (WHERE f.is_cutoff) AS cutoff_violations
FROM fact_trips f
JOIN dim_location src ON f.source_location_id = src.location_id
JOIN dim_location dst ON f.destination_location_id = dst.location_id
GROUP BY src.center_name, dst.center_name
HAVING count(*) > 10
