WITH leaders AS (
    SELECT ticker
    FROM priced_bars
    WHERE volume > 0 AND date BETWEEN '2025-06-02' AND '2026-06-01'
    GROUP BY ticker
    ORDER BY sum(turnover) DESC, ticker
    LIMIT 200
), returns AS (
    SELECT * FROM past_year_returns SEMI JOIN leaders USING (ticker)
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*)::INT AS shared_days,
       CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM returns a JOIN returns b ON a.date = b.date AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker
HAVING count(*) >= 60
