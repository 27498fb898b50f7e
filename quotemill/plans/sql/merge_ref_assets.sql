SELECT * FROM ref_assets ANTI JOIN ref_asset_edits USING (ticker)
UNION ALL
SELECT * EXCLUDE (edit_id, edited_at, edit_type)
FROM ref_asset_edits
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY edited_at DESC, edit_id DESC) = 1
    AND edit_type = 'upsert'
