WITH bars AS (
    SELECT split_part(ticker, '-', 1) AS ticker_short, ticker,
           CASE WHEN count(*) OVER (PARTITION BY split_part(ticker, '-', 1), date) > 1 THEN date END AS clash
    FROM daily_bars
    WHERE asset_class = 'crypto'
)
SELECT ticker_short, string_agg(DISTINCT ticker, ',' ORDER BY ticker) AS tickers,
       count(DISTINCT clash) AS clash_days, min(clash) AS first_clash, max(clash) AS last_clash
FROM bars
GROUP BY ticker_short
HAVING count(DISTINCT ticker) > 1
