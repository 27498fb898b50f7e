SELECT * FROM ref_assets
