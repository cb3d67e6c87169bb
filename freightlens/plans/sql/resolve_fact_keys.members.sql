SELECT ingest_seq, trip_uuid, CAST(trip_creation_time AS DATE) AS full_date,
       source_center, source_name, destination_center, destination_name, 'Unknown' AS vehicle_type
FROM ({{accepted_rows}}) a
