count(*) FILTER (WHERE trip_uuid IS NULL) AS trip_uuid,
       count(*) FILTER (WHERE route_schedule_uuid IS NULL) AS route_schedule_uuid,
       count(*) FILTER (WHERE route_type IS NULL) AS route_type,
       count(*) FILTER (WHERE date_id IS NULL) AS date_id,
       count(*) FILTER (WHERE source_location_id IS NULL) AS source_location_id,
       count(*) FILTER (WHERE destination_location_id IS NULL) AS destination_location_id,
       count(*) FILTER (WHERE vehicle_id IS NULL) AS vehicle_id,
       count(*) FILTER (WHERE actual_time IS NULL) AS actual_time,
       count(*) FILTER (WHERE osrm_time IS NULL) AS osrm_time,
       count(*) FILTER (WHERE time_deviation IS NULL) AS time_deviation,
       count(*) FILTER (WHERE actual_distance_to_destination IS NULL) AS actual_distance_to_destination,
       count(*) FILTER (WHERE osrm_distance IS NULL) AS osrm_distance,
       count(*) FILTER (WHERE segment_factor IS NULL) AS segment_factor,
       count(*) FILTER (WHERE is_cutoff IS NULL) AS is_cutoff,
       count(*) FILTER (WHERE source_name IS NULL) AS source_name,
       count(*) FILTER (WHERE source_code IS NULL) AS source_code,
       count(*) FILTER (WHERE dest_name IS NULL) AS dest_name,
       count(*) FILTER (WHERE dest_code IS NULL) AS dest_code,
       count(*) FILTER (WHERE full_date IS NULL) AS full_date,
       count(*) FILTER (WHERE day_of_week IS NULL) AS day_of_week,
       count(*) FILTER (WHERE is_weekend IS NULL) AS is_weekend,
       count(*) FILTER (WHERE month IS NULL) AS month,
       count(*) FILTER (WHERE year IS NULL) AS year,
       count(*) FILTER (WHERE vehicle_type IS NULL) AS vehicle_type,
       count(*) FILTER (WHERE route IS NULL) AS route,
       count(*) FILTER (WHERE efficiency_ratio IS NULL) AS efficiency_ratio,
       count(*) FILTER (WHERE distance_efficiency IS NULL) AS distance_efficiency
