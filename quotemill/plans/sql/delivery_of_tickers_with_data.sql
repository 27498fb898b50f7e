SELECT ticker, * EXCLUDE (ticker)
FROM adjusted
QUALIFY count(coalesce(open, high, low, close, volume)) OVER (PARTITION BY ticker) > 0
