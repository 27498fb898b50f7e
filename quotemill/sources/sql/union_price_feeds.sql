SELECT feed, ticker, date, open, high, low, close, adj_close, volume, asset_class, ingestion_date, source
FROM (
    SELECT 'raw_prices' AS feed, * FROM landed
    UNION ALL BY NAME
    SELECT 'provider_bars' AS feed, * FROM delivered
    UNION ALL BY NAME
    SELECT 'intraday_bars' AS feed, ticker, source, bar_time::DATE AS date,
           if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high, if(isnan(low), NULL, low) AS low,
           if(isnan(close), NULL, close) AS close, if(isnan(volume), NULL, volume) AS volume
    FROM intraday_bars
)
