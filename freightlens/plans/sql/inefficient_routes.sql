SELECT route, avg(efficiency_ratio) AS avg_efficiency
FROM ({{trip_view}}) tv
WHERE route IS NOT NULL
GROUP BY route
HAVING avg(efficiency_ratio) < 0.7
ORDER BY route
LIMIT 3
