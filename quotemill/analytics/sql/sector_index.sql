SELECT *, 100 * exp(sum(mean_log_return) OVER (PARTITION BY sector ORDER BY date)) AS index_level
FROM sector_returns
