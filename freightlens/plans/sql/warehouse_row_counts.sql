WITH f AS ({{flagged_feed}}),
cut AS (SELECT ingest_seq AS cut FROM f WHERE reason IS NOT NULL ORDER BY ingest_seq LIMIT 1 OFFSET 100),
acc AS (
  SELECT * FROM f
  WHERE reason IS NULL AND (NOT EXISTS (SELECT 1 FROM cut) OR ingest_seq <= (SELECT max(cut) FROM cut))
),
new_trips AS (
  SELECT DISTINCT trip_uuid FROM acc
  WHERE NOT EXISTS (SELECT 1 FROM fact_trips ft WHERE ft.trip_uuid = acc.trip_uuid)
),
new_dates AS (
  SELECT DISTINCT CAST(trip_creation_time AS DATE) AS full_date FROM acc
  EXCEPT SELECT full_date FROM dim_date
),
members AS (
  SELECT source_center AS center_code, source_name AS center_name, 'Source' AS type FROM acc
  UNION SELECT destination_center, destination_name, 'Destination' FROM acc
),
new_members AS (
  SELECT * FROM members m
  WHERE NOT EXISTS (
    SELECT 1 FROM dim_location l
    WHERE l.center_code = m.center_code AND l.center_name = m.center_name AND l.type = m.type)
),
new_vehicles AS (
  SELECT DISTINCT 'Unknown' AS vehicle_type FROM acc
  WHERE NOT EXISTS (SELECT 1 FROM dim_vehicles WHERE vehicle_type = 'Unknown')
)
SELECT 'fact_trips' AS table_name, (SELECT count(*) FROM fact_trips) + (SELECT count(*) FROM new_trips) AS row_count
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date) + (SELECT count(*) FROM new_dates)
UNION ALL SELECT 'dim_location', (SELECT count(*) FROM dim_location) + (SELECT count(*) FROM new_members)
UNION ALL SELECT 'dim_vehicles', (SELECT count(*) FROM dim_vehicles) + (SELECT count(*) FROM new_vehicles)
