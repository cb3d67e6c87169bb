SELECT full_date, day, month, year, day_of_week, is_weekend FROM dim_date
UNION ALL
SELECT full_date, {{date_attributes}} FROM ({{new_date_members}}) d
WHERE full_date NOT IN (SELECT full_date FROM dim_date)
