SELECT f.trip_uuid, f.route_schedule_uuid, f.route_type, f.date_id, f.source_location_id,
       f.destination_location_id, f.vehicle_id, f.actual_time, f.osrm_time, f.time_deviation,
       f.actual_distance_to_destination, f.osrm_distance, f.segment_factor, f.is_cutoff,
       src.center_name AS source_name, src.center_code AS source_code,
       dst.center_name AS dest_name, dst.center_code AS dest_code,
       d.full_date, d.day_of_week, d.is_weekend, d.month, d.year, v.vehicle_type,
       src.center_name || ' → ' || dst.center_name AS route,
       CASE WHEN f.actual_time <> 0 THEN f.osrm_time / f.actual_time END AS efficiency_ratio,
       CASE WHEN f.actual_distance_to_destination <> 0
            THEN f.osrm_distance / f.actual_distance_to_destination END AS distance_efficiency
FROM fact_trips f
JOIN dim_location src ON f.source_location_id = src.location_id
JOIN dim_location dst ON f.destination_location_id = dst.location_id
JOIN dim_date d ON f.date_id = d.date_id
JOIN dim_vehicles v ON f.vehicle_id = v.vehicle_id
