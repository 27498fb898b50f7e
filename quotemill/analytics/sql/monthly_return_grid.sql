WITH months AS (
    SELECT ticker, date_trunc('month', date) AS start, arg_max(close, date) AS close
    FROM priced_bars
    GROUP BY ALL
), years AS (
    SELECT ticker, year(date)::INT AS year, arg_max(close, date) AS close FROM priced_bars GROUP BY ALL
), grid AS (
    SELECT own.ticker, year(own.start) AS year,
           map(list(month(own.start)), list((own.close - earlier.close) / earlier.close)) AS returns
    FROM months own
    LEFT JOIN months earlier ON earlier.ticker = own.ticker AND earlier.start = own.start - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT own.ticker, own.year, returns[1] AS jan_return, returns[2] AS feb_return,
       returns[3] AS mar_return, returns[4] AS apr_return, returns[5] AS may_return,
       returns[6] AS jun_return, returns[7] AS jul_return, returns[8] AS aug_return,
       returns[9] AS sep_return, returns[10] AS oct_return, returns[11] AS nov_return,
       returns[12] AS dec_return, (own.close - earlier.close) / earlier.close AS year_return
FROM years own
JOIN grid USING (ticker, year)
LEFT JOIN years earlier ON earlier.ticker = own.ticker AND earlier.year = own.year - 1
