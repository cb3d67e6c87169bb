WITH tv AS ({{trip_view}})
SELECT {{trip_list}} FROM tv
WHERE actual_distance_to_destination BETWEEN 0 AND (SELECT max(actual_distance_to_destination) FROM tv)
  AND actual_time BETWEEN 0 AND (SELECT max(actual_time) FROM tv)
