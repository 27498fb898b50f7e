SELECT DISTINCT ingestion_date, ingestion_date - 3 AS first_day
FROM raw_prices
WHERE load_kind = 'incremental'
