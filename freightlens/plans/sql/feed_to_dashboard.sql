WITH new_trips AS ({{appended_trips}}),
trips AS (
  SELECT full_date, day_of_week, route_type, vehicle_type, route, time_deviation, is_cutoff FROM ({{trip_view}}) v
  UNION ALL
  SELECT full_date, dayname(full_date), route_type, 'Unknown', source_name || ' → ' || destination_name, time_deviation, is_cutoff
  FROM new_trips
),
items AS (
  SELECT unnest([
    {'report': 'total', 'item': 'all'},
    {'report': 'date', 'item': CAST(full_date AS VARCHAR)},
    {'report': 'weekday', 'item': day_of_week},
    {'report': 'route_type', 'item': route_type},
    {'report': 'vehicle_type', 'item': vehicle_type},
    {'report': 'route', 'item': route}]) AS i, time_deviation, is_cutoff
  FROM trips
)
SELECT i.report AS report, i.item AS item, count(*) AS trip_count, avg(time_deviation) AS avg_deviation,
       count(*) FILTER (WHERE is_cutoff) AS cutoff_count, count(*) FILTER (WHERE time_deviation > 30) AS late_count
FROM items GROUP BY ALL
