SELECT ticker, bar_id, source, bar_time, close, received_at
FROM live_rows
WHERE bar_time IS NOT NULL AND close > 0
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY bar_time DESC, received_at DESC, bar_id DESC) = 1
