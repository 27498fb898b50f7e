SELECT ticker, date, volatility_30d FROM facts
