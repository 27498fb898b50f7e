SELECT ticker, date, avg(close) OVER week AS ma_7d, avg(close) OVER month AS ma_30d,
       (count(*) OVER month)::INT AS bars_30d, stddev_samp(daily_return) OVER month AS volatility_30d
FROM daily_bars
WINDOW week AS (PARTITION BY ticker ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
       month AS (PARTITION BY ticker ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
