SELECT ticker, year(date)::INT AS year, count(*)::INT AS bars,
       CASE WHEN min(close) < max(close) THEN regr_slope(ln(close), dayofyear(date) - 1) ELSE 0 END
           AS daily_growth,
       exp(regr_intercept(ln(close), dayofyear(date) - 1)) AS start_level,
       CASE WHEN min(close) < max(close) THEN pow(corr(ln(close), dayofyear(date)), 2) END AS r_squared
FROM priced_bars
GROUP BY ticker, year(date)
HAVING count(*) >= 20
