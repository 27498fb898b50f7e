SELECT if(asset_class = 'crypto', 'table', 'view') AS model, * EXCLUDE (asset_class, ticker) FROM marts
