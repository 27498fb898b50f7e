SELECT bar_id, live.ticker, bar_time, live.close, daily.date AS reference_date,
       daily.close AS reference_close, (live.close - daily.close) / daily.close AS move
FROM live_rows live ASOF JOIN priced_bars daily ON daily.ticker = live.ticker AND live.date > daily.date
WHERE bar_time IS NOT NULL AND live.close > 0 AND abs(move) >= 0.05
