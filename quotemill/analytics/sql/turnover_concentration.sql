WITH monthly AS (
    SELECT asset_class, date_trunc('month', date)::DATE AS month, ticker, sum(turnover) AS turnover
    FROM priced_bars
    WHERE volume > 0
    GROUP BY ALL
), shares AS (
    SELECT *, turnover / sum(turnover) OVER market AS share,
           row_number() OVER (market ORDER BY turnover DESC, ticker) AS place
    FROM monthly
    WINDOW market AS (PARTITION BY asset_class, month)
)
SELECT asset_class, month, count(*) AS tickers, arg_min(ticker, place) AS leader,
       max(share) AS leader_share, sum(share) FILTER (place <= 10) AS top10_share,
       sum(share * share) AS concentration
FROM shares
GROUP BY asset_class, month
