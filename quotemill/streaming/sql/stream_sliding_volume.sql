SELECT ticker, time_bucket(INTERVAL 15 MINUTES, bar_time) - to_minutes(offset_minutes) AS window_start,
       count(*) AS bars, coalesce(sum(volume) FILTER (volume > 0), 0) AS volume,
       sum(close * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS vwap
FROM (SELECT *, unnest([0, 15, 30, 45]) AS offset_minutes FROM live_bars)
GROUP BY ALL
