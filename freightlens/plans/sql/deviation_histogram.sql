WITH tv AS ({{trip_view}}),
b AS (SELECT min(time_deviation) AS lo, max(time_deviation) AS hi FROM tv),
x AS (
  SELECT CAST(CASE WHEN b.hi = b.lo THEN 0
                   ELSE least(floor((time_deviation - b.lo) * 50 / (b.hi - b.lo)), 49) END AS INTEGER) AS bin,
         b.lo, b.hi
  FROM tv, b WHERE time_deviation IS NOT NULL
)
SELECT bin, any_value(lo) + bin * (any_value(hi) - any_value(lo)) / 50 AS bin_start,
       any_value(lo) + (bin + 1) * (any_value(hi) - any_value(lo)) / 50 AS bin_end,
       count(*) AS trip_count
FROM x GROUP BY bin ORDER BY bin
