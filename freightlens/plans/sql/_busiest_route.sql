(SELECT route FROM ({{trip_view}}) b WHERE route IS NOT NULL
 GROUP BY route ORDER BY count(*) DESC, route LIMIT 1)
