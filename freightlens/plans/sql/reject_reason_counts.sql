SELECT reason, count(*) AS row_count
FROM ({{flagged_feed}}) f
WHERE reason IS NOT NULL
GROUP BY reason
