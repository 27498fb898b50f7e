WITH steps AS (
    SELECT ticker, date, lead(close) OVER series / close AS growth,
           avg(close) OVER (series ROWS 6 PRECEDING)
           > (1 + 1e-9) * avg(close) OVER (series ROWS 29 PRECEDING) AS held
    FROM priced_bars
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
    QUALIFY number >= 30 AND growth IS NOT NULL
)
SELECT ticker, count(*)::INT AS steps, (count(*) FILTER (held))::INT AS held_steps,
       (count(*) FILTER (held AND NOT was_held))::INT AS entries,
       coalesce(product(growth) FILTER (held), 1) AS strategy_growth, product(growth) AS hold_growth
FROM (SELECT *, lag(held, 1, false) OVER (PARTITION BY ticker ORDER BY date) AS was_held FROM steps)
GROUP BY ticker
