SELECT * FROM ({{trip_view}}) tv
WHERE full_date BETWEEN DATE '2025-03-10' AND DATE '2025-03-23' AND route_type = 'Ftl'
