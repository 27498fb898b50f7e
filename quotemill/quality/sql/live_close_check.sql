WITH live AS (
    SELECT ticker, source, date, count(*)::INT AS bars, arg_max(close, bar_time) AS live_close
    FROM live_bars
    GROUP BY ALL
)
SELECT live.*, close AS landed_close, (live_close - close) / close AS difference,
       CASE WHEN close IS NULL THEN 'not_landed' WHEN abs(difference) <= 0.01 THEN 'agrees'
            ELSE 'differs' END AS status
FROM live LEFT JOIN priced_bars USING (ticker, date)
