SELECT vehicle_type, count(*) AS trip_count,
       round_even(avg(time_deviation) * 100, 0) / 100 + 0.0 AS avg_deviation,
       round_even(avg(actual_distance_to_destination) * 100, 0) / 100 + 0.0 AS avg_distance
FROM ({{trip_view}}) tv
WHERE vehicle_type IS NOT NULL
GROUP BY vehicle_type
