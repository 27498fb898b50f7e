WITH arrivals AS (
    SELECT first(asset_class ORDER BY ingestion_date, asset_class DESC) AS asset_class,
           (min(ingestion_date) - date)::INT AS delay_days,
           bool_and(load_kind <> 'incremental') AS by_backfill
    FROM landed
    WHERE close IS NOT NULL AND date >= '2026-04-08'
    GROUP BY ticker, date
)
SELECT asset_class, delay_days, count(*) AS bars, count(*) FILTER (by_backfill) AS backfill_only,
       sum(count(*)) OVER (PARTITION BY asset_class ORDER BY delay_days)
       / sum(count(*)) OVER (PARTITION BY asset_class) AS cumulative_share
FROM arrivals
GROUP BY asset_class, delay_days
