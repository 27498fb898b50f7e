SELECT ticker, date, close, daily_return, avg(close) OVER (series ROWS 6 PRECEDING) AS ma_7,
       avg(close) OVER (series ROWS 29 PRECEDING) AS ma_30,
       stddev_samp(daily_return) OVER (series ROWS 29 PRECEDING) AS volatility_30d
FROM daily_bars
WINDOW series AS (PARTITION BY ticker ORDER BY date)
QUALIFY lead(date) OVER series IS NULL
