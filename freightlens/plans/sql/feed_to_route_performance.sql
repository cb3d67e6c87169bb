SELECT source_name AS source, destination_name AS destination,
       count(*) AS trip_count,
       avg(time_deviation) AS avg_deviation,
       avg(actual_time) AS avg_actual_time,
       avg(osrm_time) AS avg_predicted_time,
       count(*) FILTER (WHERE is_cutoff) AS cutoff_violations
FROM ({{first_rows}}) r
GROUP BY source_name, destination_name
HAVING count(*) > 10
ORDER BY trip_count DESC, source, destination
