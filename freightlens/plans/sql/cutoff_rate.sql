SELECT coalesce(100.0 * count(*) FILTER (WHERE is_cutoff) / nullif(count(*), 0), 0.0) AS cutoff_rate_pct,
       coalesce(100.0 * count(*) FILTER (WHERE is_cutoff) / nullif(count(*), 0), 0.0) > 10 AS breached
FROM ({{trip_view}}) tv
