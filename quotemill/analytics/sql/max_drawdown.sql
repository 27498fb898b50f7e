WITH falls AS (
    SELECT ticker, date, close, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak,
           (peak - close) / peak AS drawdown
    FROM priced_bars
), troughs AS (
    SELECT ticker, date AS trough_date, peak AS lost_peak
    FROM falls
    WHERE drawdown > 0
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown DESC, date) = 1
)
SELECT ticker, max(drawdown) AS max_drawdown,
       max(date) FILTER (date < trough_date AND close = lost_peak) AS peak_date, trough_date,
       min(date) FILTER (date > trough_date AND close >= lost_peak) AS recovery_date,
       arg_max(drawdown, date) AS current_drawdown
FROM falls LEFT JOIN troughs USING (ticker)
GROUP BY ticker, trough_date
