WITH feed_bars AS (
    {{ingest_json_feed}} UNION ALL {{ingest_csv_feed}}
), copies AS (
    SELECT ticker, date, 'main' AS source, close, ingestion_date, NULL AS line_id FROM winners
    UNION ALL
    SELECT ticker, date, file_format, close, delivered_on, line_id
    FROM feed_bars JOIN feed_lines USING (line_id) JOIN listed USING (ticker)
    WHERE reject_reason IS NULL
), chosen AS (
    SELECT ticker, date, source, close
    FROM copies
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date ORDER BY source = 'main' DESC, ingestion_date DESC, line_id DESC) = 1
), filled AS (
    SELECT *, avg(close) OVER (series ROWS 6 PRECEDING) AS ma_7,
           avg(close) OVER (series ROWS 29 PRECEDING) AS ma_30,
           stddev_samp(daily_return) OVER (series ROWS 29 PRECEDING) AS volatility_30d
    FROM (SELECT *, (close - lag(close) OVER series) / nullif(lag(close) OVER series, 0) AS daily_return
          FROM chosen WINDOW series AS (PARTITION BY ticker ORDER BY date NULLS FIRST))
    WINDOW series AS (PARTITION BY ticker ORDER BY date NULLS FIRST)
)
SELECT * FROM filled
