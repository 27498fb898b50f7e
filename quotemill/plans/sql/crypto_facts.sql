SELECT * FROM facts WHERE asset_class = 'crypto'
