SELECT coalesce(sub_asset_class, 'unknown') AS sub_asset_class, dayname(date) AS day_of_week_name,
       count(*) AS bars, avg(daily_return) AS mean_return,
       count(*) FILTER (daily_return > 0) / count(*) AS up_share,
       avg(volume) FILTER (volume >= 0) AS mean_volume
FROM priced_bars LEFT JOIN assets USING (ticker)
WHERE asset_class = 'crypto' AND daily_return IS NOT NULL
GROUP BY ALL
