WITH tv AS ({{trip_view}}),
v AS (
  UNPIVOT (SELECT actual_time, osrm_time, time_deviation, actual_distance_to_destination, osrm_distance FROM tv)
  ON COLUMNS(*) INTO NAME measure VALUE x
),
measures AS (
  SELECT * FROM (VALUES ('actual_time'), ('osrm_time'), ('time_deviation'),
                        ('actual_distance_to_destination'), ('osrm_distance')) t(measure)
)
SELECT m.measure, count(v.x) AS count,
       round_even(avg(v.x) * 100, 0) / 100 + 0.0 AS mean,
       round_even(stddev_samp(v.x) * 100, 0) / 100 + 0.0 AS std,
       round_even(min(v.x) * 100, 0) / 100 + 0.0 AS min,
       round_even(quantile_cont(v.x, 0.25) * 100, 0) / 100 + 0.0 AS q25,
       round_even(quantile_cont(v.x, 0.5) * 100, 0) / 100 + 0.0 AS q50,
       round_even(quantile_cont(v.x, 0.75) * 100, 0) / 100 + 0.0 AS q75,
       round_even(max(v.x) * 100, 0) / 100 + 0.0 AS max
FROM measures m LEFT JOIN v ON v.measure = m.measure
GROUP BY m.measure
