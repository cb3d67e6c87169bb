day(full_date)::INTEGER AS day, month(full_date)::INTEGER AS month, year(full_date)::INTEGER AS year,
dayname(full_date) AS day_of_week, dayofweek(full_date) IN (0, 6) AS is_weekend
