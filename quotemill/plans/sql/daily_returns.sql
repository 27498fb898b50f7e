SELECT ticker, date, daily_return FROM facts
