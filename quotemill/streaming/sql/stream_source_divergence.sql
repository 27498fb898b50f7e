SELECT ticker, bar_time,
       CASE WHEN b.close IS NULL THEN 'only_a' WHEN a.close IS NULL THEN 'only_b'
            WHEN abs(a.close - b.close) > 0.01 * abs(a.close) THEN 'diverged' END AS status,
       a.close AS close_a, b.close AS close_b
FROM (SELECT * FROM live_bars WHERE source = 'feed_a') a
FULL JOIN (SELECT * FROM live_bars WHERE source = 'feed_b') b USING (ticker, bar_time)
WHERE status IS NOT NULL
