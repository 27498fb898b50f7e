SELECT ticker, grain, date_trunc(grain, date)::DATE AS period_start,
       first(open ORDER BY date) FILTER (open IS NOT NULL) AS open, max(high) AS high,
       min(low) AS low, last(close ORDER BY date) AS close, sum(volume)::DOUBLE AS volume,
       count(*)::INT AS bars
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM daily_bars)
GROUP BY ALL
