WITH matched AS (
    SELECT bars.ticker, date, close, edit_type, sub_asset_class, risk_level
    FROM daily_bars bars
    LEFT JOIN ref_asset_edits edits ON edits.ticker = bars.ticker AND edited_at::DATE <= date
    QUALIFY row_number() OVER (PARTITION BY bars.ticker, date ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT matched.ticker, date, close,
       CASE WHEN edit_type = 'upsert' THEN matched.sub_asset_class
            WHEN edit_type IS NULL THEN assets.sub_asset_class END AS sub_asset_class,
       CASE WHEN edit_type = 'upsert' THEN matched.risk_level
            WHEN edit_type IS NULL THEN assets.risk_level END AS risk_level,
       CASE WHEN edit_type = 'upsert' THEN 'edit' WHEN edit_type = 'delete' THEN 'deleted'
            WHEN assets.ticker IS NOT NULL THEN 'base' ELSE 'none' END AS origin
FROM matched LEFT JOIN assets ON assets.ticker = matched.ticker
