SELECT f.trip_uuid,
       EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = f.date_id) AS date_found,
       EXISTS (SELECT 1 FROM dim_location l WHERE l.location_id = f.source_location_id) AS source_found,
       EXISTS (SELECT 1 FROM dim_location l WHERE l.location_id = f.destination_location_id) AS destination_found,
       EXISTS (SELECT 1 FROM dim_vehicles v WHERE v.vehicle_id = f.vehicle_id) AS vehicle_found
FROM fact_trips f
WHERE NOT (EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = f.date_id)
       AND EXISTS (SELECT 1 FROM dim_location l WHERE l.location_id = f.source_location_id)
       AND EXISTS (SELECT 1 FROM dim_location l WHERE l.location_id = f.destination_location_id)
       AND EXISTS (SELECT 1 FROM dim_vehicles v WHERE v.vehicle_id = f.vehicle_id))
