WITH scaled AS (
    SELECT bars.ticker, date, previous_close, close, coalesce(product(amount), 1) AS factor
    FROM priced_bars bars
    LEFT JOIN notices ON notices.ticker = bars.ticker AND action_type = 'split'
        AND ex_date > date AND ex_date >= ingestion_date AND ex_date < '2026-06-03'
    GROUP BY ALL
), framed AS (
    SELECT *, lag(factor) OVER series / factor AS split_ratio,
           list(close) OVER (series ROWS BETWEEN 3 PRECEDING AND 2 FOLLOWING) AS closes
    FROM scaled
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, previous_close, close, previous_close / close AS jump, split_ratio,
       jump / split_ratio > 0.8 AND jump / split_ratio < 1.25 AS explained
FROM framed
WHERE len(closes) = 6 AND (list_min(closes[:3]) >= 1.8 * list_max(closes[4:])
                           OR list_min(closes[4:]) >= 1.8 * list_max(closes[:3]))
