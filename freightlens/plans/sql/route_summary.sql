SELECT any_value(route) AS route, count(*) AS trip_count,
       avg(time_deviation) AS avg_deviation, min(time_deviation) AS min_deviation,
       max(time_deviation) AS max_deviation, avg(actual_distance_to_destination) AS avg_distance,
       100.0 * (count(*) - count(*) FILTER (WHERE is_cutoff)) / count(*) AS success_pct
FROM ({{trip_view}}) tv
WHERE route = {{busiest_route}}
HAVING count(*) > 0
