SELECT trip_uuid, full_date, actual_time, osrm_time, time_deviation, is_cutoff
FROM ({{trip_view}}) tv
WHERE route = {{busiest_route}}
ORDER BY full_date DESC, trip_uuid
LIMIT 10
