SELECT route, avg(time_deviation) AS avg_deviation
FROM ({{trip_view}}) tv
WHERE route IS NOT NULL
GROUP BY route
HAVING avg(time_deviation) > 60
ORDER BY route
LIMIT 5
