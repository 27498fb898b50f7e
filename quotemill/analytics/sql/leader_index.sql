WITH leaders AS (
    SELECT asset_class, (date_trunc('month', date) + INTERVAL 1 MONTH)::DATE AS month, ticker
    FROM priced_bars
    WHERE turnover IS NOT NULL
    GROUP BY asset_class, month, ticker
    QUALIFY row_number() OVER (PARTITION BY asset_class, month ORDER BY sum(turnover) DESC, ticker) <= 20
), members AS (
    SELECT *, (count(*) OVER (PARTITION BY asset_class, month))::INT AS members FROM leaders
), days AS (
    SELECT members.asset_class, date, members.members, sum(log_return) / members.members AS log_return
    FROM priced_bars JOIN members
        ON members.ticker = priced_bars.ticker AND month = date_trunc('month', date)
    GROUP BY members.asset_class, date, members.members
)
SELECT *, 100 * exp(sum(log_return) OVER (PARTITION BY asset_class ORDER BY date)) AS index_level
FROM days
