SELECT adjusted.*, asset_class, DATE '2026-06-03' AS ingestion_date, 'incremental' AS load_kind
FROM adjusted JOIN listed USING (ticker)
WHERE date BETWEEN '2026-05-31' AND '2026-06-02'
QUALIFY count(coalesce(open, high, low, close, volume)) OVER (PARTITION BY ticker) > 0
