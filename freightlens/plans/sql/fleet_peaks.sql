WITH legs AS (SELECT start_time AS s, end_time AS e FROM ({{trip_legs}}) l WHERE start_time < end_time),
dates AS (SELECT DISTINCT unnest([CAST(s AS DATE), CAST(e AS DATE)]) AS date FROM legs),
moments AS (
  SELECT CAST(s AS DATE) AS date, s AS m FROM legs UNION SELECT date, CAST(date AS TIMESTAMP) FROM dates
),
-- Legs under way at a moment: those started by then less those ended by then.
starts AS (SELECT s AS m, sum(count(*)) OVER (ORDER BY s) AS n FROM legs GROUP BY s),
ends AS (SELECT e AS m, sum(count(*)) OVER (ORDER BY e) AS n FROM legs GROUP BY e),
counted AS (
  SELECT date, moments.m, coalesce(starts.n, 0) - coalesce(ends.n, 0) AS legs
  FROM moments ASOF LEFT JOIN starts ON moments.m >= starts.m ASOF LEFT JOIN ends ON moments.m >= ends.m
),
parts AS (
  SELECT date, sum(epoch_us(least(e, CAST(date AS TIMESTAMP) + INTERVAL 1 DAY) - greatest(s, CAST(date AS TIMESTAMP)))) / 6e7 / 1440 AS avg_legs
  FROM dates JOIN legs ON s < CAST(date AS TIMESTAMP) + INTERVAL 1 DAY AND e > CAST(date AS TIMESTAMP)
  GROUP BY date
)
SELECT date, CAST(legs AS BIGINT) AS peak_legs, m AS peak_time, coalesce(avg_legs, 0) AS avg_legs
FROM counted LEFT JOIN parts USING (date)
QUALIFY row_number() OVER (PARTITION BY date ORDER BY legs DESC, m) = 1
