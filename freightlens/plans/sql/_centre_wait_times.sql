SELECT center_code, count(*) AS stop_count, avg(wait) AS avg_wait, median(wait) AS median_wait, max(wait) AS max_wait
FROM (
  SELECT a.destination_center AS center_code, epoch_us(b.start_time - a.end_time) / 6e7 AS wait
  FROM legs a JOIN legs b
    ON a.trip_uuid = b.trip_uuid AND b.leg_no = a.leg_no + 1 AND a.destination_center = b.source_center
) s
WHERE wait IS NOT NULL
GROUP BY center_code
