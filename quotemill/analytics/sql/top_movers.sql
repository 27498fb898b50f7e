SELECT date, asset_class, CASE WHEN daily_return > 0 THEN 'gain' ELSE 'loss' END AS side,
       (row_number() OVER (
           PARTITION BY date, asset_class, daily_return > 0
           ORDER BY abs(daily_return) DESC, ticker))::INT AS place,
       ticker, close, daily_return
FROM priced_bars
WHERE daily_return <> 0
QUALIFY place <= 5
