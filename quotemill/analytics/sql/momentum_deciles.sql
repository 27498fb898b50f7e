WITH months AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month, arg_max(close, date) AS close
    FROM priced_bars
    GROUP BY ALL
), contenders AS (
    SELECT own.ticker, own.month, (own.close - earlier.close) / earlier.close AS momentum,
           (later.close - own.close) / own.close AS forward_return
    FROM months own
    JOIN months earlier ON earlier.ticker = own.ticker AND earlier.month = own.month - INTERVAL 6 MONTHS
    JOIN months later ON later.ticker = own.ticker AND later.month = own.month + INTERVAL 1 MONTH
), sorted AS (
    SELECT *, 1 + 10 * (row_number() OVER (PARTITION BY month ORDER BY momentum, ticker) - 1)
                  // count(*) OVER (PARTITION BY month) AS decile
    FROM contenders
)
SELECT month, decile::INT AS decile, count(*) AS tickers, median(momentum) AS median_momentum,
       median(forward_return) AS median_forward_return
FROM sorted
GROUP BY month, decile
