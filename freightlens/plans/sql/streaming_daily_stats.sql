WITH t AS (
  SELECT d.full_date, f.time_deviation, f.is_cutoff, f.actual_distance_to_destination
  FROM fact_trips f JOIN dim_date d ON f.date_id = d.date_id
  UNION ALL
  SELECT full_date, time_deviation, is_cutoff, actual_distance_to_destination FROM ({{appended_trips}}) a
)
SELECT full_date, count(*) AS trip_count, avg(time_deviation) AS avg_deviation,
       count(*) FILTER (WHERE is_cutoff) AS cutoff_count,
       avg(actual_distance_to_destination) AS avg_distance
FROM t GROUP BY full_date ORDER BY full_date
