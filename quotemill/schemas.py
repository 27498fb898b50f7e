"""Explicit schemas for the input tables and column order for the published tables."""

PRICE_COLUMNS = ("open", "high", "low", "close")
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = ("date", *VALUE_COLUMNS, "ticker", "asset_class")
BATCH_COLUMNS = ("ingestion_date", "load_kind")
# The two values of ``load_kind``: a backfill and a daily load.
HISTORICAL = "historical"
INCREMENTAL = "incremental"
RAW_COLUMNS = (*BAR_COLUMNS, *BATCH_COLUMNS)
INDICATOR_COLUMNS = ("daily_return", "ma_7", "ma_30", "volatility_30d")
FACT_COLUMNS = (*BAR_COLUMNS, *INDICATOR_COLUMNS)
ASSET_ATTRIBUTES = (
    "full_name",
    "asset_class",
    "sector",
    "sub_asset_class",
    "region",
    "risk_level",
)
DIMENSION_COLUMNS = ("ticker", *ASSET_ATTRIBUTES)

# If a ticker is listed under multiple classes, the last one in this tuple takes precedence.
ASSET_CLASSES = ("crypto", "stock", "etf")

_VALUE_COLUMNS_DDL = "open double, high double, low double, close double, volume double"

RAW_PRICES = (
    f"date date, {_VALUE_COLUMNS_DDL}, ticker string, asset_class string, "
    "ingestion_date date, load_kind string"
)
PROVIDER_BARS = (
    "ticker string, date timestamp_ntz, open double, high double, low double, close double, "
    "adj_close double, volume bigint"
)
INTRADAY_BARS = (
    f"bar_id bigint, ticker string, source string, bar_time timestamp_ntz, {_VALUE_COLUMNS_DDL}, "
    "received_at timestamp_ntz"
)
PANEL_FILES = "file_id bigint, delivered_on date, content string"
FEED_LINES = "line_id bigint, file_format string, delivered_on date, line string"
ASSET_UNIVERSE = "ticker string, asset_class string"
REF_ASSETS = ", ".join(f"{name} string" for name in DIMENSION_COLUMNS)
REF_ASSET_EDITS = (
    f"edit_id bigint, edited_at timestamp_ntz, edit_type string, {REF_ASSETS}"
)
CORPORATE_ACTIONS = (
    "action_id bigint, ticker string, ex_date date, action_type string, amount double, "
    "new_ticker string, announced_on date"
)
MARKET_HOLIDAYS = "holiday_date date, market string, holiday_name string"

INPUT_TABLES = {
    "raw_prices": RAW_PRICES,
    "provider_bars": PROVIDER_BARS,
    "intraday_bars": INTRADAY_BARS,
    "panel_files": PANEL_FILES,
    "feed_lines": FEED_LINES,
    "asset_universe": ASSET_UNIVERSE,
    "ref_assets": REF_ASSETS,
    "ref_asset_edits": REF_ASSET_EDITS,
    "corporate_actions": CORPORATE_ACTIONS,
    "market_holidays": MARKET_HOLIDAYS,
}
