WITH loads AS (
    SELECT 'historical' AS load_kind, DATE '2026-06-03' AS ingestion_date, DATE '2018-01-01' AS first_day
    UNION ALL
    SELECT 'incremental', day::DATE, day::DATE - 3
    FROM generate_series(DATE '2026-04-08', DATE '2026-06-03', INTERVAL 1 DAY) AS due(day)
    WHERE day = '2026-06-03'
       OR day::DATE NOT IN (SELECT ingestion_date FROM raw_prices WHERE load_kind = 'incremental')
), covered AS (
    SELECT load_kind, ingestion_date, ticker, count(*) AS row_count,
           count(adj_close) + count(volume) AS value_count
    FROM loads JOIN delivered ON date >= first_day AND date < ingestion_date
    GROUP BY ALL
), due AS (
    SELECT load_kind, ingestion_date, ticker, asset_class FROM loads, listed
)
SELECT load_kind, ingestion_date, ticker,
       CASE WHEN row_count IS NULL THEN 'absent' WHEN value_count = 0 THEN 'empty'
            WHEN asset_class IS NULL THEN 'unclassified' ELSE 'landed' END AS outcome,
       asset_class, coalesce(row_count, 0) AS provider_rows
FROM covered FULL JOIN due USING (load_kind, ingestion_date, ticker)
