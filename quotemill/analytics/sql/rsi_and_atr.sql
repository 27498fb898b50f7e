WITH RECURSIVE moves AS (
    SELECT ticker, date, number, greatest(close - previous_close, 0) AS gain,
           greatest(previous_close - close, 0) AS loss,
           greatest(high, low, close, previous_close) - least(high, low, close, previous_close) AS true_range
    FROM priced_bars
    WHERE number > 1
), smoothed AS (
    SELECT ticker, max(date) AS date, 15::BIGINT AS number, avg(gain) AS gain, avg(loss) AS loss,
           avg(true_range) AS true_range
    FROM moves
    WHERE moves.number <= 15
    GROUP BY ticker
    HAVING count(*) = 14
    UNION ALL
    SELECT moves.ticker, moves.date, moves.number, (13 * smoothed.gain + moves.gain) / 14,
           (13 * smoothed.loss + moves.loss) / 14, (13 * smoothed.true_range + moves.true_range) / 14
    FROM smoothed JOIN moves ON moves.ticker = smoothed.ticker AND moves.number = smoothed.number + 1
)
SELECT ticker, date, coalesce(100 * gain / nullif(gain + loss, 0), 50) AS rsi_14, true_range AS atr_14
FROM smoothed
