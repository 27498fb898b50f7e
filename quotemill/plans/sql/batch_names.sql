SELECT DISTINCT load_kind, ingestion_date, strftime(ingestion_date, '%Y-%m-%d') AS day_name
FROM raw_prices
