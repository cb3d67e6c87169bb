WITH whole AS ({{whole_trips}})
SELECT * FROM whole
UNION ALL
SELECT f.trip_uuid, NULL, d.full_date, f.route_type, s.center_code, s.center_name, t.center_code, t.center_name,
       f.actual_time, f.osrm_time, f.time_deviation, f.actual_distance_to_destination, f.osrm_distance, f.is_cutoff
FROM fact_trips f
LEFT JOIN dim_date d USING (date_id)
LEFT JOIN dim_location s ON s.location_id = f.source_location_id
LEFT JOIN dim_location t ON t.location_id = f.destination_location_id
WHERE f.trip_uuid NOT IN (SELECT trip_uuid FROM whole)
