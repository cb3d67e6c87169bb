SELECT ingest_seq, trip_uuid, reason FROM ({{flagged_feed}}) f WHERE reason IS NOT NULL
