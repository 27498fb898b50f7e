SELECT date, coalesce(sub_asset_class, 'unknown') AS sub_asset_class, count(*) AS tickers,
       sum(greatest(volume, 0))::DOUBLE AS total_volume, coalesce(sum(turnover), 0) AS turnover,
       median(daily_return) AS median_return
FROM priced_bars LEFT JOIN assets USING (ticker)
WHERE asset_class = 'crypto'
GROUP BY ALL
