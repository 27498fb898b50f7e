WITH periods AS (
    SELECT ticker, horizon_days, max(date) FILTER (is_before) AS start_date, max(date) AS end_date,
           (arg_max(close, date) - arg_max(close, date) FILTER (is_before))
           / arg_max(close, date) FILTER (is_before) AS period_return
    FROM (SELECT *, date <= DATE '2026-06-01' - horizon_days AS is_before
          FROM (SELECT *, unnest([7, 30, 90, 365]) AS horizon_days FROM priced_bars))
    WHERE date <= '2026-06-01'
    GROUP BY ticker, horizon_days
)
SELECT *, CASE WHEN period_return IS NOT NULL
               THEN rank() OVER (PARTITION BY horizon_days ORDER BY period_return DESC NULLS LAST)
          END AS return_rank
FROM periods
