WITH days AS (
    SELECT ticker, min(date) + unnest(range(max(date) - min(date) + 1))::INT AS date
    FROM daily_bars
    GROUP BY ticker
)
SELECT days.ticker, days.date, close, bars.date AS price_date, bars.date < days.date AS is_filled
FROM days ASOF JOIN daily_bars bars ON bars.ticker = days.ticker AND days.date >= bars.date
