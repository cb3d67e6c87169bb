WITH a AS (SELECT * FROM ({{flagged_feed}}) f WHERE reason IS NULL),
c AS (
  SELECT source_center, count(*) AS segment_count, count(DISTINCT trip_uuid) AS trip_count
  FROM a GROUP BY source_center
)
SELECT source_center, segment_count,
       100.0 * segment_count / sum(segment_count) OVER () AS segment_share_pct,
       trip_count,
       100.0 * trip_count / (SELECT count(DISTINCT trip_uuid) FROM a) AS trip_share_pct
FROM c
ORDER BY segment_count DESC, source_center
