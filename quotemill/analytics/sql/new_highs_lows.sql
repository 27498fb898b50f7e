WITH compared AS (
    SELECT ticker, date, close, max({'close': close, 'date': date}) OVER past_year AS top,
           max({'close': -close, 'date': date}) OVER past_year AS bottom
    FROM priced_bars
    WINDOW past_year AS (
        PARTITION BY ticker ORDER BY date
        RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY date - min(date) OVER (PARTITION BY ticker) >= 365
)
SELECT ticker, date, 'high' AS kind, close, top.close AS previous_record, top.date AS previous_record_date
FROM compared
WHERE close > top.close
UNION ALL
SELECT ticker, date, 'low', close, -bottom.close, bottom.date FROM compared WHERE close < -bottom.close
