WITH splits AS (
    SELECT * FROM notices WHERE action_type = 'split' AND ex_date < '2026-06-03'
), repaired AS (
    SELECT bars.ticker, date, close, coalesce(product(amount), 1) AS split_factor,
           close / split_factor AS repaired_close
    FROM daily_bars bars
    LEFT JOIN splits ON splits.ticker = bars.ticker AND ex_date > date AND ex_date >= ingestion_date
    GROUP BY bars.ticker, date, close
)
SELECT *, (repaired_close - lag(repaired_close) OVER series)
          / nullif(lag(repaired_close) OVER series, 0) AS repaired_return
FROM repaired
WINDOW series AS (PARTITION BY ticker ORDER BY date)
