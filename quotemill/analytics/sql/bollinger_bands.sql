SELECT ticker, date, close, avg(close) OVER frame AS middle_band,
       middle_band + 2 * stddev_pop(close) OVER frame AS upper_band,
       middle_band - 2 * stddev_pop(close) OVER frame AS lower_band,
       CASE WHEN close - upper_band > 1e-9 * middle_band THEN 'above'
            WHEN lower_band - close > 1e-9 * middle_band THEN 'below' ELSE 'inside' END AS band_position
FROM priced_bars
WINDOW frame AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING)
QUALIFY number >= 20
