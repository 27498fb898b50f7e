SELECT ticker, date_trunc('month', date)::DATE AS month, count(*)::INT AS bars,
       coalesce(sum(turnover), 0) / count(*) AS mean_turnover,
       1e6 * avg(abs(log_return) / turnover) AS price_impact,
       1 - count(turnover) / count(*) AS untraded_share,
       count(*) FILTER (close = previous_close) / nullif(count(previous_close), 0) AS unmoved_share
FROM priced_bars
GROUP BY ALL
