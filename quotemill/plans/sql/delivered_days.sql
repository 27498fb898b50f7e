SELECT ticker, date, date::DATE AS day FROM provider_bars
