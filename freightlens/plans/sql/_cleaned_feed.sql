-- The cleaned feed: exact repeats (equal in all trip fields, NULL equal to NULL) keep
-- only their lowest ingest_seq; the kept rows are typed.
WITH na AS ({{feed_na}}),
kept AS (
  SELECT ingest_seq FROM na
  QUALIFY row_number() OVER (PARTITION BY {{trip_fields}} ORDER BY ingest_seq) = 1
),
typed AS ({{typed_feed}})
SELECT typed.* FROM typed JOIN kept USING (ingest_seq)
