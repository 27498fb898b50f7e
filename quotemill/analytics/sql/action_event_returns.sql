WITH events AS (
    SELECT ticker, action_type, ex_date, min(number) AS event_number
    FROM corporate_actions JOIN priced_bars USING (ticker)
    WHERE action_type IN ('split', 'dividend') AND date BETWEEN ex_date AND ex_date + 7
    GROUP BY ticker, action_type, ex_date
)
SELECT action_type, (number - event_number)::INT AS bar_offset, count(*) AS events,
       avg(daily_return) AS mean_return, median(daily_return) AS median_return
FROM events JOIN priced_bars USING (ticker)
WHERE abs(number - event_number) <= 5 AND daily_return IS NOT NULL
GROUP BY ALL
