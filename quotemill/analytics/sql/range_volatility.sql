SELECT ticker, date_trunc('month', date)::DATE AS month, count(span)::INT AS bars,
       if(bars >= 10, stddev_samp(log_return), NULL) AS close_to_close,
       if(bars >= 10, sqrt(avg(span) / (4 * ln(2))), NULL) AS parkinson,
       if(bars >= 10, sqrt(avg(0.5 * span - (2 * ln(2) - 1) * body)), NULL) AS garman_klass
FROM (SELECT *, low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high AS is_sound,
             CASE WHEN is_sound THEN pow(ln(high / low), 2) END AS span,
             CASE WHEN is_sound THEN pow(ln(close / open), 2) END AS body
      FROM priced_bars)
GROUP BY ticker, month
