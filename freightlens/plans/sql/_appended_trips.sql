SELECT * FROM ({{first_rows}}) r
WHERE NOT EXISTS (SELECT 1 FROM fact_trips ft WHERE ft.trip_uuid = r.trip_uuid)
