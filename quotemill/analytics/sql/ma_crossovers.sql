WITH averaged AS (
    SELECT ticker, date, close, avg(close) OVER (series ROWS 6 PRECEDING) AS ma_7,
           avg(close) OVER (series ROWS 29 PRECEDING) AS ma_30
    FROM priced_bars
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
    QUALIFY number >= 30
)
SELECT ticker, date, CASE WHEN ma_7 > ma_30 THEN 'up' ELSE 'down' END AS direction, close, ma_7, ma_30
FROM averaged
WHERE abs(ma_7 - ma_30) > 1e-9 * ma_30
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY date)
