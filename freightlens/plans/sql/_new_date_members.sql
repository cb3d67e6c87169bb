SELECT DISTINCT CAST(trip_creation_time AS DATE) AS full_date FROM ({{accepted_rows}}) a
