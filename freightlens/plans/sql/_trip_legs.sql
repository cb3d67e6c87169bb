SELECT trip_uuid, source_center, destination_center,
       CAST(row_number() OVER (PARTITION BY trip_uuid ORDER BY min(od_start_time) NULLS LAST, source_center, destination_center) AS INTEGER) AS leg_no,
       count(*) AS segment_count, min(od_start_time) AS start_time, max(od_end_time) AS end_time,
       sum(segment_actual_time) AS actual_minutes, sum(segment_osrm_time) AS predicted_minutes,
       sum(segment_osrm_distance) AS predicted_km
FROM ({{leg_rows}}) r
GROUP BY trip_uuid, source_center, destination_center
