SELECT ticker, date,
       sum(close * traded) OVER (series ROWS 29 PRECEDING)
       / nullif(sum(traded) OVER (series ROWS 29 PRECEDING), 0) AS vwap_30,
       traded / nullif(avg(traded) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0)
           AS relative_volume,
       (sum(coalesce(sign(close - previous_close), 0) * traded::HUGEINT) OVER series)::DOUBLE
           AS on_balance_volume
FROM (SELECT *, greatest(volume, 0) AS traded FROM priced_bars)
WINDOW series AS (PARTITION BY ticker ORDER BY date)
