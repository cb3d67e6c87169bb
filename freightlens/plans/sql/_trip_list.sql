trip_uuid, route, full_date, actual_time, osrm_time, time_deviation, actual_distance_to_destination, is_cutoff
