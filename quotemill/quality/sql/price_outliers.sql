WITH centres AS (
    SELECT ticker, median(log_return) AS centre FROM priced_bars GROUP BY ticker
    HAVING count(log_return) >= 30
), spreads AS (
    SELECT ticker, centre, median(abs(log_return - centre)) AS spread
    FROM priced_bars JOIN centres USING (ticker)
    GROUP BY ticker, centre
)
SELECT ticker, date, close, previous_close, log_return,
       (log_return - centre) / nullif(spread, 0) AS score
FROM priced_bars JOIN spreads USING (ticker)
WHERE abs(score) > 10
