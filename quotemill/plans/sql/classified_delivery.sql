SELECT ticker, * EXCLUDE (ticker) FROM adjusted JOIN listed USING (ticker)
