SELECT center_code, hour, sum(departures)::BIGINT AS departures, sum(arrivals)::BIGINT AS arrivals
FROM (
  SELECT source_center AS center_code, date_trunc('hour', start_time) AS hour, 1 AS departures, 0 AS arrivals FROM ({{trip_legs}}) a
  UNION ALL
  SELECT destination_center, date_trunc('hour', end_time), 0, 1 FROM ({{trip_legs}}) b
) e
WHERE hour IS NOT NULL
GROUP BY ALL
