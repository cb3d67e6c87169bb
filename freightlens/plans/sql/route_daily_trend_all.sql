SELECT route, full_date, avg(time_deviation) AS avg_deviation, count(*) AS trip_count
FROM ({{trip_view}}) tv
WHERE route IS NOT NULL
GROUP BY route, full_date
