SELECT DISTINCT date, dayname(date) AS day_of_week_name FROM raw_prices
