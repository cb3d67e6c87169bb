SELECT source_center AS center_code, source_name AS center_name, 'Source' AS type FROM ({{accepted_rows}}) a
UNION
SELECT destination_center, destination_name, 'Destination' FROM ({{accepted_rows}}) a
