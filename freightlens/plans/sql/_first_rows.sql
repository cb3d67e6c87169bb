SELECT trip_uuid, ingest_seq, CAST(trip_creation_time AS DATE) AS full_date,
       source_center, source_name, destination_center, destination_name,
       route_schedule_uuid, route_type, actual_time, osrm_time, time_deviation,
       actual_distance_to_destination, osrm_distance, segment_factor, is_cutoff
FROM ({{flagged_feed}}) f
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY trip_uuid ORDER BY ingest_seq) = 1
