SELECT full_date, avg(time_deviation) AS avg_deviation, count(*) AS trip_count
FROM ({{trip_view}}) tv
WHERE route = {{busiest_route}}
GROUP BY full_date ORDER BY full_date
