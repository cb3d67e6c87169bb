WITH f AS ({{flagged_feed}}),
cut AS (SELECT ingest_seq AS cut FROM f WHERE reason IS NOT NULL ORDER BY ingest_seq LIMIT 1 OFFSET 100)
SELECT ingest_seq, trip_uuid, reason IS NOT NULL AS rejected
FROM f
WHERE NOT EXISTS (SELECT 1 FROM cut) OR ingest_seq <= (SELECT max(cut) FROM cut)
