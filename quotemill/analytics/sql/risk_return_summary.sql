SELECT ticker, year(date)::INT AS year, count(*)::INT AS return_count,
       avg(daily_return) AS mean_return, stddev_samp(daily_return) AS volatility,
       CASE WHEN min(daily_return) < max(daily_return) THEN mean_return / volatility END AS sharpe_ratio,
       sqrt(avg(pow(least(daily_return, 0), 2))) AS downside_deviation,
       min(daily_return) AS worst_return, max(daily_return) AS best_return
FROM priced_bars
WHERE daily_return IS NOT NULL
GROUP BY ticker, year(date)
HAVING count(*) >= 20
