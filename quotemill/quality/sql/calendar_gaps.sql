WITH pairs AS (
    SELECT ticker, asset_class, date, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS earlier,
           CASE right(ticker, 3) WHEN '.DE' THEN 'DE' WHEN '.AS' THEN 'AS' ELSE 'US' END AS market
    FROM daily_bars
), days AS (
    SELECT *, earlier + unnest(range(1, date - earlier))::INT AS day FROM pairs
)
SELECT ticker, min(day) AS first_missing, max(day) AS last_missing, count(*)::INT AS missing_days
FROM days LEFT JOIN market_holidays holidays ON holiday_date = day AND holidays.market = days.market
WHERE asset_class = 'crypto' OR (isodow(day) <= 5 AND holiday_date IS NULL)
GROUP BY ticker, date
