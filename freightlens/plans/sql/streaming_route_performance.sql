WITH t AS (
  SELECT src.center_name AS source, dst.center_name AS destination,
         f.time_deviation, f.actual_time, f.osrm_time, f.is_cutoff
  FROM fact_trips f
  JOIN dim_location src ON f.source_location_id = src.location_id
  JOIN dim_location dst ON f.destination_location_id = dst.location_id
  UNION ALL
  SELECT source_name, destination_name, time_deviation, actual_time, osrm_time, is_cutoff
  FROM ({{appended_trips}}) a
)
SELECT source, destination, count(*) AS trip_count, avg(time_deviation) AS avg_deviation,
       avg(actual_time) AS avg_actual_time, avg(osrm_time) AS avg_predicted_time,
       count(*) FILTER (WHERE is_cutoff) AS cutoff_violations
FROM t GROUP BY source, destination HAVING count(*) > 10
ORDER BY trip_count DESC, source, destination
