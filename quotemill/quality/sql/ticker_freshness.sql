SELECT listed.ticker, listed.asset_class, max(date) AS last_date,
       max(ingestion_date) AS last_ingestion_date, (DATE '2026-06-03' - last_date)::INT AS age_days,
       CASE WHEN last_date IS NULL THEN 'never' WHEN age_days > 3 THEN 'stale' ELSE 'fresh' END AS status
FROM listed
LEFT JOIN landed ON landed.ticker = listed.ticker AND close IS NOT NULL AND date < '2026-06-03'
GROUP BY listed.ticker, listed.asset_class
