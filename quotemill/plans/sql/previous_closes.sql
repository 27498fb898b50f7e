SELECT ticker, date, close,
       lag(close) OVER (PARTITION BY ticker ORDER BY date NULLS FIRST) AS previous_close
FROM winners
