WITH missed AS (
    SELECT day::DATE AS ingestion_date
    FROM generate_series(DATE '2026-04-08', DATE '2026-06-02', INTERVAL 1 DAY) AS due(day)
    EXCEPT
    SELECT ingestion_date FROM raw_prices WHERE load_kind = 'incremental'
), ratios AS (
    SELECT ticker, ingestion_date, adj_close / close AS later
    FROM provider_bars JOIN missed ON date < ingestion_date
    WHERE close > 0 AND adj_close > 0 AND NOT isnan(close) AND NOT isnan(adj_close)
    QUALIFY row_number() OVER (PARTITION BY ticker, ingestion_date ORDER BY date DESC, later DESC) = 1
)
SELECT date, open / coalesce(later, 1) AS open, high / coalesce(later, 1) AS high,
       low / coalesce(later, 1) AS low, close / coalesce(later, 1) AS close, volume, ticker,
       asset_class, ingestion_date, 'incremental' AS load_kind
FROM adjusted
JOIN listed USING (ticker)
JOIN missed ON date BETWEEN ingestion_date - 3 AND ingestion_date - 1
LEFT JOIN ratios USING (ticker, ingestion_date)
QUALIFY count(coalesce(adjusted.close, volume)) OVER (PARTITION BY ingestion_date, ticker) > 0
