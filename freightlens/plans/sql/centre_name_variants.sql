WITH a AS (SELECT * FROM ({{flagged_feed}}) f WHERE reason IS NULL),
u AS (
  SELECT source_center AS center_code, source_name AS center_name, received_at FROM a
  UNION ALL
  SELECT destination_center, destination_name, received_at FROM a
),
per_name AS (
  SELECT center_code, center_name, count(*) AS row_count,
         min(received_at) AS first_received, max(received_at) AS last_received
  FROM u GROUP BY center_code, center_name
)
SELECT *, count(*) OVER (PARTITION BY center_code) AS names_for_code
FROM per_name
QUALIFY names_for_code > 1
ORDER BY center_code, first_received, center_name
