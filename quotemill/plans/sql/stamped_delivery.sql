SELECT ticker, * EXCLUDE (ticker), DATE '2026-06-03' AS ingestion_date FROM adjusted
