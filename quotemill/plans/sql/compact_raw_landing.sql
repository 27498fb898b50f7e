SELECT DISTINCT *
FROM landed
WHERE close IS NOT NULL
QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY ticker, date)
