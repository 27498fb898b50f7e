SELECT load_kind, ingestion_date, asset_class, count(*) AS row_count,
       count(DISTINCT ticker) AS tickers, count(*) - count(close) AS rows_without_close,
       count(*) - count(date) AS rows_without_date, min(date) AS first_date, max(date) AS last_date
FROM landed
GROUP BY GROUPING SETS ((load_kind, ingestion_date, asset_class), (load_kind, ingestion_date), ())
