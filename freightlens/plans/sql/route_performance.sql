SELECT * FROM ({{route_performance}}) rp ORDER BY trip_count DESC, source, destination
