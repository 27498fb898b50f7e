WITH ratios AS (
    SELECT ticker, date::DATE AS day, close, adj_close / close AS ratio
    FROM provider_bars
    WHERE close > 0 AND adj_close > 0 AND NOT isnan(close) AND NOT isnan(adj_close)
        AND date < '2026-06-03'
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date::DATE ORDER BY date DESC, close DESC, adj_close DESC) = 1
), steps AS (
    SELECT ticker, day, lag(day) OVER series AS previous_day, lag(close) OVER series AS previous_close,
           ratio / lag(ratio) OVER series AS observed
    FROM ratios
    WINDOW series AS (PARTITION BY ticker ORDER BY day)
), noticed AS (
    SELECT steps.ticker, day AS date, observed, previous_close,
           product(amount) FILTER (action_type = 'split') AS split,
           sum(amount) FILTER (action_type = 'dividend') AS dividend
    FROM steps LEFT JOIN notices
        ON notices.ticker = steps.ticker AND ex_date > previous_day AND ex_date <= day
    WHERE observed IS NOT NULL
    GROUP BY ALL
)
SELECT ticker, date, split, dividend, observed,
       CASE WHEN coalesce(dividend, 0) < previous_close
            THEN coalesce(split, 1) / (1 - coalesce(dividend, 0) / previous_close) END AS expected,
       CASE WHEN coalesce(split, dividend) IS NULL THEN 'no_notice'
            WHEN abs(ln(observed / expected)) <= 0.002 THEN 'agrees'
            WHEN abs(ln(observed)) <= 0.002 THEN 'not_applied' ELSE 'differs' END AS status
FROM noticed
WHERE coalesce(split, dividend) IS NOT NULL OR abs(ln(observed)) > 0.002
