WITH tested AS (
    SELECT ticker, daily_return < list_sort(list(daily_return) OVER (
               PARTITION BY ticker ORDER BY date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING))[13] AS breach
    FROM priced_bars
    QUALIFY number >= 252
), counts AS (
    SELECT ticker, count(breach) AS days, count(*) FILTER (breach) AS breaches
    FROM (SELECT DISTINCT ticker FROM priced_bars) LEFT JOIN tested USING (ticker)
    GROUP BY ticker
)
SELECT *,
       CASE WHEN days >= 100 THEN
           2 * (if(breaches = 0, 0, breaches * ln(breaches / days / 0.05))
                + if(breaches = days, 0, (days - breaches) * ln((1 - breaches / days) / 0.95)))
       END AS likelihood_ratio,
       CASE WHEN days < 100 THEN 'too_short' WHEN likelihood_ratio <= 3.841 THEN 'fits'
            WHEN breaches > 0.05 * days THEN 'too_low' ELSE 'too_high' END AS verdict
FROM counts
