SELECT ticker, facts.* EXCLUDE (ticker), nullif(sub_asset_class, '') AS sub_asset_class
FROM facts LEFT JOIN ref_assets USING (ticker)
WHERE facts.asset_class = 'crypto'
