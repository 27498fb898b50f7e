WITH counted AS (
    SELECT *, [full_name, asset_class, sector, sub_asset_class, region, risk_level] AS attributes
    FROM ref_asset_edits
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY ticker, edited_at)
), boundaries AS (
    SELECT *
    FROM counted
    WINDOW edits AS (PARTITION BY ticker ORDER BY edited_at)
    QUALIFY edit_type = 'delete'
        OR lag(edit_type) OVER edits IS DISTINCT FROM 'upsert'
        OR lag(attributes) OVER edits IS DISTINCT FROM attributes
)
SELECT ticker, edited_at AS valid_from,
       lead(edited_at) OVER (PARTITION BY ticker ORDER BY edited_at) AS valid_to,
       valid_to IS NULL AS is_current,
       full_name, asset_class, sector, sub_asset_class, region, risk_level
FROM boundaries
QUALIFY edit_type = 'upsert'
