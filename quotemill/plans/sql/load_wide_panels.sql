WITH scaled AS (
    SELECT file_id, date, open * ratio AS open, high * ratio AS high, low * ratio AS low,
           CASE WHEN has_adj_close THEN adj_close ELSE close END AS close, volume, ticker, delivered_on
    FROM (SELECT *, CASE WHEN has_adj_close THEN adj_close / nullif(close, 0) ELSE 1 END AS ratio
          FROM panel_bars)
)
SELECT date, open, high, low, close, volume, ticker, asset_class,
       delivered_on AS ingestion_date, 'incremental' AS load_kind
FROM scaled JOIN listed USING (ticker)
QUALIFY count(coalesce(open, high, low, close, volume)) OVER (PARTITION BY file_id, ticker) > 0
