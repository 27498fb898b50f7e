WITH copies AS (
    SELECT ticker, date, close, ingestion_date
    FROM landed
    WHERE (load_kind, ingestion_date) <> ('historical', DATE '2026-06-03')
    UNION ALL
    SELECT ticker, date, close, DATE '2026-06-03'
    FROM adjusted SEMI JOIN listed USING (ticker)
    WHERE date BETWEEN '2018-01-01' AND '2026-06-02'
), closes AS (
    SELECT ticker, date, arg_max(close, (ingestion_date, close)) AS close
    FROM copies
    WHERE close IS NOT NULL
    GROUP BY ticker, date
), returns AS (
    SELECT *, (close - lag(close) OVER series) / nullif(lag(close) OVER series, 0) AS daily_return
    FROM closes
    WINDOW series AS (PARTITION BY ticker ORDER BY date NULLS FIRST)
)
SELECT *, avg(close) OVER (series ROWS 6 PRECEDING) AS ma_7,
       avg(close) OVER (series ROWS 29 PRECEDING) AS ma_30,
       stddev_samp(daily_return) OVER (series ROWS 29 PRECEDING) AS volatility_30d
FROM returns
WINDOW series AS (PARTITION BY ticker ORDER BY date NULLS FIRST)
