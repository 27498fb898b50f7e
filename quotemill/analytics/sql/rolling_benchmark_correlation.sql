SELECT ticker, date,
       CASE WHEN min(own_return) OVER frame < max(own_return) OVER frame
                 AND min(market_return) OVER frame < max(market_return) OVER frame
            THEN corr(own_return, market_return) OVER frame END AS correlation_60
FROM benchmark_pairs
WINDOW frame AS (PARTITION BY ticker ORDER BY date ROWS 59 PRECEDING)
QUALIFY pair_number >= 60
