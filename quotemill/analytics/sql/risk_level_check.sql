WITH measured AS (
    SELECT ticker, stddev_samp(log_return) AS volatility
    FROM priced_bars
    GROUP BY ticker
    HAVING count(log_return) >= 30
), levels AS (
    SELECT ticker, min(nullif(lower(risk_level), '')) AS level FROM ref_assets GROUP BY ticker
)
SELECT ticker, coalesce(level, 'unknown') AS risk_level, volatility,
       median(volatility) OVER (PARTITION BY coalesce(level, 'unknown')) AS level_median,
       CASE WHEN volatility > 2 * level_median THEN 'riskier'
            WHEN volatility < level_median / 2 THEN 'calmer' ELSE 'fits' END AS verdict
FROM measured LEFT JOIN levels USING (ticker)
