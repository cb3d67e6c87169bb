SELECT center_code, center_name, type FROM dim_location
UNION ALL
SELECT * FROM ({{location_members}}) m
WHERE NOT EXISTS (
  SELECT 1 FROM dim_location l
  WHERE l.center_code = m.center_code AND l.center_name = m.center_name AND l.type = m.type)
