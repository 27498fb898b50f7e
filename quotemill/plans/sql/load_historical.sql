SELECT adjusted.*, asset_class, DATE '2026-06-03' AS ingestion_date, 'historical' AS load_kind
FROM adjusted JOIN listed USING (ticker)
WHERE date >= '2018-01-01' AND date < '2026-06-03'
QUALIFY count(coalesce(open, high, low, close, volume)) OVER (PARTITION BY ticker) > 0
