SELECT * FROM provider_bars WHERE date >= '2018-01-01' AND date < '2026-06-03'
