WITH mentions AS (
    SELECT ticker, asset_class, 'universe' AS origin FROM asset_universe
    UNION ALL SELECT ticker, asset_class, 'dimension' FROM ref_assets WHERE ticker IS NOT NULL
    UNION ALL SELECT ticker, asset_class, 'raw' FROM raw_prices
)
SELECT ticker, count(*) FILTER (origin = 'universe') AS universe_rows,
       count(*) FILTER (origin = 'dimension') AS dimension_rows,
       count(*) FILTER (origin = 'raw') AS raw_rows, listed.asset_class AS universe_class,
       count(DISTINCT nullif(mentions.asset_class, '')) > 1 AS class_conflict,
       CASE WHEN raw_rows = 0 OR dimension_rows = 1 THEN 'none'
            WHEN dimension_rows = 0 THEN 'unmatched' ELSE 'multiplied' END AS mart_effect
FROM mentions LEFT JOIN listed USING (ticker)
GROUP BY ticker, listed.asset_class
