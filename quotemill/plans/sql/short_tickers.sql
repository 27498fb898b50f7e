SELECT DISTINCT ticker, split_part(ticker, '-', 1) AS ticker_short FROM raw_prices
