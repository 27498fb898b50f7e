SELECT 'facts' AS table_name, 'unique_bar' AS check_name, 'error' AS severity,
       count(*) - count(DISTINCT (ticker, date)) AS failures FROM facts
UNION ALL SELECT 'facts', 'has_close', 'error', count(*) FROM facts WHERE close IS NULL
UNION ALL SELECT 'facts', 'known_class', 'error', count(*) FROM facts
          WHERE asset_class NOT IN ('crypto', 'stock', 'etf')
UNION ALL SELECT 'facts', 'has_date', 'warning', count(*) FROM facts WHERE date IS NULL
UNION ALL SELECT 'facts', 'positive_close', 'warning', count(*) FROM facts WHERE close <= 0
UNION ALL SELECT 'facts', 'ticker_in_dimension', 'warning', count(DISTINCT ticker)
          FROM facts ANTI JOIN ref_assets USING (ticker)
UNION ALL SELECT 'dimension', 'has_ticker', 'warning', count(*) FROM ref_assets WHERE ticker IS NULL
UNION ALL SELECT 'dimension', 'unique_ticker', 'warning', count(ticker)
          FROM (SELECT ticker FROM ref_assets GROUP BY ticker HAVING count(*) > 1)
UNION ALL SELECT 'mart', 'row_count', 'error', 0
