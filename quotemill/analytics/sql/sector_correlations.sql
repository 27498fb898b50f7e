SELECT a.sector AS sector_a, b.sector AS sector_b, count(*)::INT AS shared_days,
       covar_samp(a.mean_log_return, b.mean_log_return) AS covariance,
       CASE WHEN count(DISTINCT a.mean_log_return) > 1 AND count(DISTINCT b.mean_log_return) > 1
            THEN corr(a.mean_log_return, b.mean_log_return) END AS correlation
FROM sector_returns a JOIN sector_returns b ON a.date = b.date AND a.sector < b.sector
GROUP BY a.sector, b.sector
HAVING count(*) >= 30
