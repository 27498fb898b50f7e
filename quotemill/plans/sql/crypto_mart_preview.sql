SELECT * EXCLUDE (asset_class, ticker) FROM marts WHERE asset_class = 'crypto'
