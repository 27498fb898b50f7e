WITH old AS (
    SELECT ticker, date, arg_max(close, (ingestion_date, close)) AS old_close
    FROM landed
    WHERE close IS NOT NULL AND ingestion_date < (SELECT max(ingestion_date) FROM raw_prices)
    GROUP BY ticker, date
)
SELECT facts.ticker, facts.date,
       CASE WHEN old_close IS NULL THEN 'added'
            WHEN old_close <> close THEN 'revised'
            WHEN bool_or(old_close IS DISTINCT FROM close) OVER earlier THEN 'affected'
       END AS change_type,
       old_close, close, daily_return, ma_7, ma_30, volatility_30d
FROM facts LEFT JOIN old ON facts.ticker = old.ticker AND facts.date IS NOT DISTINCT FROM old.date
WINDOW earlier AS (
    PARTITION BY facts.ticker ORDER BY facts.date NULLS FIRST
    ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY change_type IS NOT NULL
