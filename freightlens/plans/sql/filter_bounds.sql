SELECT min(full_date) AS first_date, max(full_date) AS last_date,
       CAST(trunc(max(time_deviation)) AS BIGINT) AS max_deviation,
       count(*) AS total_trips,
       max(actual_distance_to_destination) AS max_distance,
       max(actual_time) AS max_actual_time
FROM ({{trip_view}}) tv
