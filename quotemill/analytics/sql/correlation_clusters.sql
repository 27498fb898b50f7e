WITH RECURSIVE returns AS (
    SELECT past_year_returns.*, sector
    FROM past_year_returns JOIN assets USING (ticker)
    WHERE sector IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY ticker) >= 60
), links AS (
    SELECT a.ticker, b.ticker AS peer
    FROM returns a JOIN returns b USING (sector, date)
    GROUP BY a.ticker, b.ticker
    HAVING count(*) >= 60 AND corr(a.log_return, b.log_return) >= 0.7
       AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
), reachable AS (
    SELECT DISTINCT ticker, sector, ticker AS member FROM returns
    UNION
    SELECT reachable.ticker, sector, peer FROM reachable JOIN links ON links.ticker = member
)
SELECT ticker, sector, min(member) AS cluster_ticker, count(*) AS cluster_size
FROM reachable
GROUP BY ticker, sector
