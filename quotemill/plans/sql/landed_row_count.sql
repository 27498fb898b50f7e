SELECT count(*) AS row_count FROM raw_prices
