SELECT ticker, * EXCLUDE (ticker) FROM adjusted
