SELECT ticker, date, ma_30 FROM facts
