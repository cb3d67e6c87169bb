WITH legs AS ({{trip_legs}}),
waits AS ({{centre_wait_times}}),
links AS (
  SELECT source_center AS a, destination_center AS b, count(*) AS leg_count, avg(actual_minutes) AS minutes
  FROM legs WHERE actual_minutes IS NOT NULL AND source_center <> destination_center
  GROUP BY ALL
)
SELECT d.a AS source_center, d.b AS destination_center, d.leg_count, d.minutes AS direct_minutes,
       x.b AS via_center, x.minutes + avg_wait + y.minutes AS relay_minutes,
       x.minutes + avg_wait + y.minutes < d.minutes AS relay_faster
FROM links d JOIN links x ON x.a = d.a JOIN links y ON y.a = x.b AND y.b = d.b JOIN waits w ON w.center_code = x.b
QUALIFY row_number() OVER (PARTITION BY d.a, d.b ORDER BY round(x.minutes + avg_wait + y.minutes, 9), x.b) = 1
