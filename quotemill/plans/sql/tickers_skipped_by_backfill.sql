WITH considered AS (
    SELECT ticker, count(*) AS row_count, count(adj_close) + count(volume) AS value_count
    FROM delivered
    WHERE date BETWEEN '2018-01-01' AND '2026-06-02'
    GROUP BY ticker
)
SELECT ticker,
       CASE WHEN row_count IS NULL THEN 'absent' WHEN value_count = 0 THEN 'empty'
            WHEN asset_class IS NULL THEN 'unclassified' END AS reason,
       asset_class, coalesce(row_count, 0) AS provider_rows
FROM considered FULL JOIN listed USING (ticker)
WHERE reason IS NOT NULL
