WITH tails AS (
    SELECT ticker, date, daily_return,
           list_sort(list(daily_return) OVER (
               PARTITION BY ticker ORDER BY date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING))[:13] AS tail
    FROM priced_bars
    QUALIFY number >= 252
)
SELECT ticker, date, daily_return, -tail[13] AS var_95, -list_avg(tail) AS expected_shortfall,
       daily_return < tail[13] AS breach
FROM tails
