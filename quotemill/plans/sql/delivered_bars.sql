SELECT * FROM provider_bars
