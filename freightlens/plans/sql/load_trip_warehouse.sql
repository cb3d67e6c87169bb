WITH f AS ({{flagged_feed}}),
cut AS (SELECT ingest_seq AS cut FROM f WHERE reason IS NOT NULL ORDER BY ingest_seq LIMIT 1 OFFSET 100),
kept AS (SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM cut) OR ingest_seq <= (SELECT max(cut) FROM cut)),
acc AS (SELECT * FROM kept WHERE reason IS NULL),
ins AS (
  SELECT count(DISTINCT trip_uuid) AS n FROM acc
  WHERE NOT EXISTS (SELECT 1 FROM fact_trips ft WHERE ft.trip_uuid = acc.trip_uuid)
),
errs AS (SELECT count(*) AS n FROM kept WHERE reason IS NOT NULL)
SELECT (SELECT count(*) FROM f) AS rows_read,
       ins.n AS inserted,
       errs.n AS errors,
       (SELECT count(*) FROM acc) - ins.n AS skipped,
       ins.n + errs.n AS processed
FROM ins, errs
