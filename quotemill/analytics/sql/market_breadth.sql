WITH counts AS (
    SELECT date, asset_class, count(*) FILTER (close > previous_close) AS advancers,
           count(*) FILTER (close < previous_close) AS decliners,
           count(*) FILTER (close = previous_close) AS unchanged,
           count(*) FILTER (close - ma_30 > 1e-9 * ma_30) AS above_ma_30
    FROM (SELECT *, avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING) AS ma_30
          FROM priced_bars)
    WHERE number > 1
    GROUP BY date, asset_class
)
SELECT *, (sum(advancers - decliners) OVER (PARTITION BY asset_class ORDER BY date))::BIGINT AS advance_line
FROM counts
