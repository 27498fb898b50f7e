SELECT ticker, current_ticker, hops, current_ticker IS NULL AS circular
FROM successors LEFT JOIN symbol_chains USING (ticker)
