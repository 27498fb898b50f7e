SELECT ticker, full_name, asset_class, date, close, volume, daily_return,
       max(close) OVER past_year AS high_365d, min(close) OVER past_year AS low_365d,
       CASE WHEN high_365d > 0 THEN (high_365d - close) / high_365d END AS below_high
FROM daily_bars LEFT JOIN assets USING (ticker)
WINDOW past_year AS (PARTITION BY ticker ORDER BY date RANGE INTERVAL 364 DAYS PRECEDING)
QUALIFY date = max(date) OVER (PARTITION BY ticker)
