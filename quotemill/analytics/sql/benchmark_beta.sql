SELECT ticker, count(*)::INT AS pair_count,
       CASE WHEN count(DISTINCT market_return) > 1 THEN regr_slope(own_return, market_return) END AS beta,
       avg(own_return) - beta * avg(market_return) AS alpha,
       CASE WHEN count(DISTINCT market_return) > 1 AND count(DISTINCT own_return) > 1
            THEN corr(own_return, market_return) END AS correlation
FROM benchmark_pairs
GROUP BY ticker
HAVING count(*) >= 30
