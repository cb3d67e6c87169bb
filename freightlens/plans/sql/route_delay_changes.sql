WITH whole AS (SELECT * FROM ({{whole_trips}}) w WHERE time_deviation IS NOT NULL),
splits AS (
  SELECT d.source_center, d.destination_center, d.full_date AS change_date,
         count(*) FILTER (WHERE w.full_date < d.full_date) AS n1, count(*) FILTER (WHERE w.full_date >= d.full_date) AS n2,
         avg(w.time_deviation) FILTER (WHERE w.full_date < d.full_date) AS m1,
         avg(w.time_deviation) FILTER (WHERE w.full_date >= d.full_date) AS m2
  FROM (SELECT DISTINCT source_center, destination_center, full_date FROM whole) d
  JOIN whole w USING (source_center, destination_center)
  GROUP BY ALL
),
scored AS (SELECT *, n1 * n2 / (n1 + n2) * (m2 - m1) ^ 2 AS score FROM splits WHERE n1 >= 5 AND n2 >= 5),
best AS (SELECT *, max(score) OVER (PARTITION BY source_center, destination_center) AS highest FROM scored)
SELECT source_center, destination_center, change_date, n1 AS trips_before, n2 AS trips_after, m1 AS avg_before, m2 AS avg_after
FROM best WHERE highest - score <= greatest(1e-6, highest * 1e-9)
QUALIFY row_number() OVER (PARTITION BY source_center, destination_center ORDER BY change_date) = 1
