SELECT feed_file, reason, count(*) AS row_count, min(ingest_seq) AS first_ingest_seq
FROM ({{flagged_feed}}) f
WHERE reason IS NOT NULL
GROUP BY feed_file, reason
ORDER BY first_ingest_seq, reason
