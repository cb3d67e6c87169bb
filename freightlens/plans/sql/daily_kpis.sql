SELECT full_date, {{kpis}} FROM ({{trip_view}}) tv GROUP BY full_date ORDER BY full_date
