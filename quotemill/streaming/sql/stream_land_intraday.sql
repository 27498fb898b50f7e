SELECT *, CASE WHEN bar_time IS NULL OR close IS NULL THEN 'rejected'
               WHEN received_at > bar_time + INTERVAL 1 HOUR THEN 'late' ELSE 'on_time' END AS status
FROM live_rows
