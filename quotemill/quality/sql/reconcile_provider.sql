WITH served AS (
    SELECT ticker, date, max(adj_close) AS provider_close
    FROM delivered
    WHERE adj_close IS NOT NULL AND date BETWEEN '2018-01-01' AND '2026-06-02'
    GROUP BY ticker, date
), stored AS (
    SELECT ticker, date, close AS stored_close
    FROM daily_bars
    JOIN (SELECT ticker, min(date) AS first_day, max(date) AS last_day FROM served GROUP BY ticker)
        USING (ticker)
    WHERE date BETWEEN first_day AND last_day
)
SELECT ticker, date,
       CASE WHEN stored_close IS NULL THEN 'not_landed' WHEN provider_close IS NULL THEN 'not_served'
            WHEN abs(stored_close - provider_close) > 0.001 * abs(provider_close) THEN 'differs'
       END AS status,
       stored_close, provider_close
FROM stored FULL JOIN served USING (ticker, date)
WHERE status IS NOT NULL
