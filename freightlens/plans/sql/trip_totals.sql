SELECT trip_uuid, count(*) AS leg_count, min(start_time) AS start_time, max(end_time) AS end_time,
       epoch_us(max(end_time) - min(start_time)) / 6e7 AS elapsed_minutes,
       sum(actual_minutes) AS actual_minutes, sum(predicted_minutes) AS predicted_minutes, sum(predicted_km) AS predicted_km,
       sum(actual_minutes) - sum(predicted_minutes) AS deviation_minutes
FROM ({{trip_legs}}) l
GROUP BY trip_uuid
