SELECT {{kpis}} FROM ({{trip_view}}) tv HAVING count(*) > 0
