SELECT route, avg(efficiency_ratio) AS avg_efficiency, count(*) AS trip_count, avg(time_deviation) AS avg_deviation
FROM ({{trip_view}}) tv
WHERE route IS NOT NULL
GROUP BY route
HAVING count(*) >= 5
