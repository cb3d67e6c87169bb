WITH tv AS ({{trip_view}}),
crit AS (
  SELECT count(*) AS n FROM (
    SELECT route FROM tv WHERE route IS NOT NULL GROUP BY route HAVING avg(time_deviation) > 60
    ORDER BY route LIMIT 5)
),
rate AS (
  SELECT coalesce(100.0 * count(*) FILTER (WHERE is_cutoff) / nullif(count(*), 0), 0.0) AS r FROM tv
),
ineff AS (
  SELECT count(*) AS n FROM (
    SELECT route FROM tv WHERE route IS NOT NULL GROUP BY route HAVING avg(efficiency_ratio) < 0.7
    ORDER BY route LIMIT 3)
)
SELECT 'Critical Delay' AS alert_type, CAST(n AS VARCHAR) || ' routes with extremely high deviations' AS description,
       'Immediate investigation required' AS action FROM crit WHERE n > 0
UNION ALL
SELECT 'High Cutoff Rate', 'Cutoff rate is ' || printf('%.1f', r) || '% (above 10% threshold)',
       'Review capacity planning' FROM rate WHERE r > 10
UNION ALL
SELECT 'Low Efficiency', CAST(n AS VARCHAR) || ' routes operating below 70% efficiency',
       'Route optimization needed' FROM ineff WHERE n > 0
