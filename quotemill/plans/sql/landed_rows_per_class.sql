SELECT asset_class, count(*) AS row_count FROM raw_prices GROUP BY asset_class
