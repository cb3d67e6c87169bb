WITH locations AS (
  SELECT *, nullif(trim(center_code, {{whitespace}}), '') AS code FROM dim_location
),
uses AS (
  SELECT location_id, max(full_date) AS last_used
  FROM (SELECT source_location_id AS location_id, date_id FROM fact_trips UNION SELECT destination_location_id, date_id FROM fact_trips) u
  JOIN dim_date USING (date_id) GROUP BY ALL
),
names AS (
  SELECT code, center_name FROM locations LEFT JOIN uses USING (location_id) WHERE code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY center_name = 'Nan', last_used DESC NULLS LAST, center_name) = 1
),
merged AS (
  SELECT l.location_id, coalesce(n.center_name, l.center_name) AS name,
         CASE WHEN code IS NULL THEN l.location_id ELSE min(l.location_id) OVER (PARTITION BY code, l.type) END AS merged_id
  FROM locations l LEFT JOIN names n USING (code)
)
SELECT trip_uuid, coalesce(s.merged_id, source_location_id) AS source_location_id,
       coalesce(d.merged_id, destination_location_id) AS destination_location_id, s.name || ' → ' || d.name AS route
FROM fact_trips f
LEFT JOIN merged s ON s.location_id = f.source_location_id
LEFT JOIN merged d ON d.location_id = f.destination_location_id
