WITH tv AS ({{trip_view}}),
c AS (
  SELECT 'early' AS anomaly, count(*) FILTER (WHERE time_deviation < -60) AS trip_count,
         ' trips arrived >1 hour early' AS text FROM tv
  UNION ALL SELECT 'late', count(*) FILTER (WHERE time_deviation > 300), ' trips with >5 hour delays' FROM tv
  UNION ALL SELECT 'zero_distance', count(*) FILTER (WHERE actual_distance_to_destination = 0),
                   ' trips with zero distance' FROM tv
  UNION ALL SELECT 'same_place', count(*) FILTER (WHERE source_name = dest_name),
                   ' trips with same source and destination' FROM tv
)
SELECT anomaly, trip_count, CAST(trip_count AS VARCHAR) || text AS description FROM c WHERE trip_count > 0
