SELECT asset_class, sector, month, count(*) AS bars, count(DISTINCT ticker) AS tickers,
       coalesce(sum(turnover), 0) AS turnover
FROM (SELECT ticker, asset_class, coalesce(sector, 'unknown') AS sector,
             date_trunc('month', date)::DATE AS month, turnover
      FROM priced_bars LEFT JOIN assets USING (ticker))
GROUP BY ROLLUP (asset_class, sector, month)
