WITH na AS ({{feed_na}}),
typed AS ({{typed_feed}}),
files AS (
  SELECT feed_file, row_number() OVER (ORDER BY min(received_at), feed_file) AS pos
  FROM na GROUP BY feed_file
),
kept_rows AS (
  SELECT ingest_seq FROM na
  QUALIFY row_number() OVER (PARTITION BY feed_file, {{trip_fields}} ORDER BY ingest_seq) = 1
),
f AS (
  SELECT t.*, {{reject_reason}} AS reason, files.pos
  FROM typed t JOIN kept_rows USING (ingest_seq) JOIN files USING (feed_file)
),
rej AS (
  SELECT feed_file, ingest_seq, row_number() OVER (PARTITION BY feed_file ORDER BY ingest_seq) AS k
  FROM f WHERE reason IS NOT NULL
),
cuts AS (SELECT feed_file, ingest_seq AS cut FROM rej WHERE k = 101),
m AS (
  SELECT f.*, (cuts.cut IS NULL OR f.ingest_seq <= cuts.cut) AS in_budget
  FROM f LEFT JOIN cuts USING (feed_file)
),
firsts AS (
  SELECT trip_uuid, feed_file FROM m
  WHERE in_budget AND reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY trip_uuid ORDER BY pos, ingest_seq) = 1
),
ins AS (
  SELECT feed_file, count(*) AS n FROM firsts
  WHERE NOT EXISTS (SELECT 1 FROM fact_trips ft WHERE ft.trip_uuid = firsts.trip_uuid)
  GROUP BY feed_file
),
per_file AS (
  SELECT feed_file,
         count(*) AS rows_read,
         count(*) FILTER (WHERE in_budget AND reason IS NOT NULL) AS errors,
         count(*) FILTER (WHERE in_budget AND reason IS NULL) AS accepted
  FROM m GROUP BY feed_file
)
SELECT p.feed_file, p.rows_read, coalesce(i.n, 0) AS inserted, p.errors,
       p.accepted - coalesce(i.n, 0) AS skipped, coalesce(i.n, 0) + p.errors AS processed
FROM per_file p LEFT JOIN ins i USING (feed_file)
