WITH lives AS (
    SELECT arg_max(asset_class, date) AS asset_class, min(date) AS first_date, max(date) AS last_date
    FROM priced_bars
    WHERE date <= '2026-06-01'
    GROUP BY ticker
), changes AS (
    SELECT asset_class, first_date AS day, true AS is_start FROM lives
    UNION ALL
    SELECT asset_class, last_date, false FROM lives WHERE last_date < DATE '2026-06-01' - 30
), months AS (
    SELECT asset_class, date_trunc('month', day)::DATE AS month,
           count(*) FILTER (is_start) AS began, count(*) FILTER (NOT is_start) AS ended
    FROM changes
    GROUP BY ALL
)
SELECT *, (sum(began - ended) OVER (PARTITION BY asset_class ORDER BY month))::BIGINT AS trading
FROM months
