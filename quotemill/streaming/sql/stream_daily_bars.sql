SELECT ticker, source, date, first(open ORDER BY bar_time) FILTER (open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low, last(close ORDER BY bar_time) AS close,
       sum(volume) AS volume, count(*)::INT AS bars
FROM live_bars
GROUP BY ticker, source, date
