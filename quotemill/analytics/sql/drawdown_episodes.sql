WITH falls AS (
    SELECT ticker, date, (max(close) OVER so_far - close) / max(close) OVER so_far AS drawdown
    FROM priced_bars
    WINDOW so_far AS (PARTITION BY ticker ORDER BY date)
), peaks AS (
    SELECT ticker, date AS peak_date, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS recovery_date
    FROM falls
    WHERE drawdown = 0
)
SELECT falls.ticker, peak_date, max(drawdown) AS depth,
       first(date ORDER BY drawdown DESC, date) AS trough_date, recovery_date,
       count(*)::INT AS bars_below_peak
FROM falls ASOF JOIN peaks ON peaks.ticker = falls.ticker AND date >= peak_date
WHERE drawdown > 0
GROUP BY ALL
HAVING depth >= 0.2
