SELECT ticker, date, ma_7 FROM facts
