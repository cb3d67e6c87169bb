SELECT DISTINCT 'Unknown' AS vehicle_type FROM ({{accepted_rows}}) a
