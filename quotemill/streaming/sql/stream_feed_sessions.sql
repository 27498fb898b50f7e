WITH times AS (
    SELECT *, epoch_us(bar_time)
              - lag(epoch_us(bar_time)) OVER (PARTITION BY ticker, source ORDER BY bar_time) AS pause
    FROM (SELECT DISTINCT ticker, source, bar_time FROM intraday_bars WHERE bar_time IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000)
              OVER (PARTITION BY ticker, source ORDER BY bar_time) AS session
    FROM times
)
SELECT ticker, source, min(bar_time) AS first_bar_time, max(bar_time) AS last_bar_time,
       count(*) AS bars, first(pause ORDER BY bar_time) // 1000000 AS pause_seconds
FROM numbered
GROUP BY ticker, source, session
