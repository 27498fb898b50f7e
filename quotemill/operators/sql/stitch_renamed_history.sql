WITH joined AS (
    SELECT coalesce(current_ticker, ticker) AS current_ticker, date, ticker AS source_ticker, close
    FROM daily_bars LEFT JOIN symbol_chains USING (ticker)
    QUALIFY row_number() OVER (
        PARTITION BY coalesce(current_ticker, ticker), date ORDER BY coalesce(hops, 0), ticker) = 1
)
SELECT *, (close - lag(close) OVER series) / nullif(lag(close) OVER series, 0) AS daily_return
FROM joined
WINDOW series AS (PARTITION BY current_ticker ORDER BY date)
