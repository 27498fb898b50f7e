WITH slots AS (
    SELECT ticker, source, date, time_bucket(INTERVAL 15 MINUTES, bar_time) AS slot,
           arg_max(close, bar_time) AS close
    FROM live_bars
    WHERE close > 0
    GROUP BY ALL
), changes AS (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY ticker, source, date ORDER BY slot)) AS change
    FROM slots
)
SELECT ticker, source, date, count(*)::INT AS returns, sqrt(sum(change * change)) AS volatility,
       max(abs(change)) AS largest_move
FROM changes
WHERE change IS NOT NULL
GROUP BY ALL
