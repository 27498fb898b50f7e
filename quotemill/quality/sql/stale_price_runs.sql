WITH islands AS (
    SELECT *, date = max(date) OVER (PARTITION BY ticker) AS is_last,
           row_number() OVER (PARTITION BY ticker ORDER BY date)
           - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS island
    FROM daily_bars
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS bars, close,
       bool_or(is_last) AS ongoing
FROM islands
GROUP BY ticker, close, island
HAVING count(*) >= 5
