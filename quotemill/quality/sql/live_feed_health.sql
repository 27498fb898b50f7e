WITH bars AS (
    SELECT source, ticker, bar_time, count(*) AS row_count, count(DISTINCT bar_id) AS versions,
           epoch_us(min(received_at)) - epoch_us(bar_time) AS delay,
           count(*) FILTER (NOT isnan(close)) AS closes
    FROM intraday_bars
    WHERE bar_time IS NOT NULL
    GROUP BY source, ticker, bar_time
)
SELECT source, bar_time::DATE AS date, count(DISTINCT ticker) AS tickers, count(*) AS bars,
       (sum(versions) - count(*))::BIGINT AS revisions,
       (sum(row_count) - sum(versions))::BIGINT AS redeliveries,
       count(*) FILTER (closes = 0) AS bars_without_close,
       count(*) FILTER (delay > 3600000000) AS late_bars,
       avg(delay // 1000000) AS mean_delay_seconds, max(delay // 1000000) AS max_delay_seconds
FROM bars
GROUP BY ALL
