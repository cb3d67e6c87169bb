SELECT * FROM ({{flagged_feed}}) f WHERE reason IS NULL
