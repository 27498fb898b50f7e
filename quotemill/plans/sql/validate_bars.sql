SELECT *, concat_ws(',',
    CASE WHEN date IS NULL THEN 'no_date' END,
    CASE WHEN date >= ingestion_date THEN 'future_date' END,
    CASE WHEN close IS NULL THEN 'no_close' END,
    CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'bad_price' END,
    CASE WHEN high < low OR open > high OR close > high OR open < low OR close < low
         THEN 'bad_range' END,
    CASE WHEN volume < 0 OR volume >= pow(2, 63) THEN 'bad_volume' END) AS reasons
FROM landed
WHERE coalesce(open, high, low, close, volume) IS NOT NULL AND reasons <> ''
