WITH na AS ({{feed_na}}),
g AS (
  SELECT ingest_seq, feed_file,
         min(ingest_seq) OVER (PARTITION BY {{trip_fields}}) AS kept_ingest_seq
  FROM na
)
SELECT ingest_seq, feed_file, kept_ingest_seq FROM g WHERE ingest_seq <> kept_ingest_seq
