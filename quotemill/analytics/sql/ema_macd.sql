WITH RECURSIVE averages AS (
    SELECT ticker, date, number, close AS ema_12, close AS ema_26, 0::DOUBLE AS macd_signal
    FROM priced_bars
    WHERE number = 1
    UNION ALL
    SELECT bars.ticker, bars.date, bars.number,
           ema_12 + 2 / 13 * (close - ema_12) AS fast, ema_26 + 2 / 27 * (close - ema_26) AS slow,
           macd_signal + 2 / 10 * (fast - slow - macd_signal)
    FROM averages JOIN priced_bars bars ON bars.ticker = averages.ticker AND bars.number = averages.number + 1
)
SELECT ticker, date, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal FROM averages
