SELECT ticker, date, ingestion_date, lag(ingestion_date) OVER loads AS previous_ingestion_date,
       lag(max(close)) OVER loads AS old_close, max(close) AS new_close,
       (new_close - old_close) / nullif(old_close, 0) AS relative_change
FROM landed
WHERE date IS NOT NULL AND close IS NOT NULL
GROUP BY ticker, date, ingestion_date
WINDOW loads AS (PARTITION BY ticker, date ORDER BY ingestion_date)
QUALIFY old_close <> new_close
