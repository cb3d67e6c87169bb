WITH legs AS ({{trip_legs}})
{{centre_wait_times}}
ORDER BY avg_wait DESC, center_code
