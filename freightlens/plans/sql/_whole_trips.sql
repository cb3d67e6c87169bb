SELECT trip_uuid, count(*) AS leg_count,
       CAST(min_by(told.at, leg_no) AS DATE) AS full_date, min_by(told.route_type, leg_no) AS route_type,
       min_by(source_center, leg_no) AS source_center, min_by(told.source_name, leg_no) AS source_name,
       max_by(destination_center, leg_no) AS destination_center, max_by(told.destination_name, leg_no) AS destination_name,
       sum(actual_minutes) AS actual_time, sum(predicted_minutes) AS osrm_time,
       sum(actual_minutes) - sum(predicted_minutes) AS time_deviation,
       sum(km) AS actual_distance_to_destination, sum(predicted_km) AS osrm_distance, bool_or(hit) AS is_cutoff
FROM ({{trip_legs}}) l
JOIN (
  SELECT trip_uuid, source_center, destination_center, max(actual_distance_to_destination) AS km, bool_or(is_cutoff) AS hit,
         min_by({'at': trip_creation_time, 'route_type': route_type, 'source_name': source_name, 'destination_name': destination_name}, ingest_seq) AS told
  FROM ({{leg_rows}}) r GROUP BY ALL
) t USING (trip_uuid, source_center, destination_center)
GROUP BY trip_uuid
