WITH landed AS (
    SELECT date, if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
           if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close,
           if(isnan(volume), NULL, volume) AS volume, ticker, asset_class, ingestion_date, load_kind
    FROM raw_prices
), typed AS (
    SELECT * REPLACE (TRY_CAST(trunc(volume) AS BIGINT) AS volume) FROM landed
), winners AS (
    SELECT * EXCLUDE (load_kind)
    FROM typed
    WHERE close IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date
        ORDER BY ingestion_date DESC, close DESC, volume DESC NULLS LAST, open DESC NULLS LAST,
                 high DESC NULLS LAST, low DESC NULLS LAST, asset_class DESC) = 1
), winners_with_returns AS (
    SELECT *, (close - lag(close) OVER series) / nullif(lag(close) OVER series, 0) AS daily_return
    FROM winners
    WINDOW series AS (PARTITION BY ticker ORDER BY date NULLS FIRST)
), facts AS (
    SELECT * EXCLUDE (ingestion_date),
           avg(close) OVER (series ROWS 6 PRECEDING) AS ma_7,
           avg(close) OVER (series ROWS 29 PRECEDING) AS ma_30,
           stddev_samp(daily_return) OVER (series ROWS 29 PRECEDING) AS volatility_30d
    FROM winners_with_returns
    WINDOW series AS (PARTITION BY ticker ORDER BY date NULLS FIRST)
), marts AS (
    SELECT facts.asset_class, ticker, date,
           -- Through text, a half is the decimal that was quoted and not its binary neighbour.
           round(close::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS close_price,
           volume, ma_30 AS moving_average_30d, ma_7 AS moving_average_7d,
           split_part(ticker, '-', 1) AS ticker_short,
           nullif(sub_asset_class, '') AS sub_asset_class, dayname(date) AS day_of_week_name
    FROM facts LEFT JOIN ref_assets USING (ticker)
), daily_bars AS (
    SELECT *, (close - lag(close) OVER series) / nullif(lag(close) OVER series, 0) AS daily_return
    FROM winners
    WHERE date IS NOT NULL
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
), priced_bars AS (
    SELECT *, row_number() OVER series AS number, lag(close) OVER series AS previous_close,
           (close - previous_close) / previous_close AS daily_return,
           ln(close / previous_close) AS log_return,
           CASE WHEN volume > 0 THEN close * volume END AS turnover
    FROM winners
    WHERE date IS NOT NULL AND close > 0
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
), past_year_returns AS (
    SELECT ticker, date, log_return
    FROM priced_bars
    WHERE log_return IS NOT NULL AND date BETWEEN '2025-06-02' AND '2026-06-01'
), benchmark_pairs AS (
    SELECT own.ticker, date, row_number() OVER series - 1 AS pair_number,
           ln(own.close / lag(own.close) OVER series) AS own_return,
           ln(market.close / lag(market.close) OVER series) AS market_return
    FROM priced_bars own JOIN priced_bars market USING (date)
    WHERE market.ticker = 'ZQOR-USD' AND own.ticker <> 'ZQOR-USD'
    WINDOW series AS (PARTITION BY own.ticker ORDER BY date)
    QUALIFY pair_number > 0
), assets AS (
    SELECT ticker, min(nullif(full_name, '')) AS full_name, min(nullif(sector, '')) AS sector,
           min(nullif(sub_asset_class, '')) AS sub_asset_class,
           min(nullif(risk_level, '')) AS risk_level
    FROM ref_assets
    GROUP BY ticker
), sector_returns AS (
    SELECT sector, date, count(*) AS members, avg(log_return) AS mean_log_return
    FROM priced_bars JOIN assets USING (ticker)
    WHERE sector IS NOT NULL AND log_return IS NOT NULL
    GROUP BY sector, date
), listed AS (
    SELECT ticker,
           CASE WHEN bool_or(asset_class = 'etf') THEN 'etf'
                WHEN bool_or(asset_class = 'stock') THEN 'stock' ELSE 'crypto' END AS asset_class
    FROM asset_universe
    GROUP BY ticker
), delivered AS (
    SELECT ticker, date::DATE AS date, if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
           if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close,
           if(isnan(adj_close), NULL, adj_close) AS adj_close, volume::DOUBLE AS volume
    FROM provider_bars
), adjusted AS (
    SELECT date, open * ratio AS open, high * ratio AS high, low * ratio AS low,
           adj_close AS close, volume, ticker
    FROM (SELECT *, adj_close / nullif(close, 0) AS ratio FROM delivered)
), panel_lines AS (
    SELECT file_id, delivered_on, generate_subscripts(lines, 1) - 1 AS line_no,
           string_split(unnest(lines), ',') AS cells
    FROM (SELECT *, list_filter(regexp_split_to_array(content, '\r?\n'), lambda line: line <> '') AS lines
          FROM panel_files)
), panel_columns AS (
    SELECT file_id, regexp_extract(cell, '^(.*)__(.*)$', 1) AS ticker,
           replace(lower(regexp_extract(cell, '^(.*)__(.*)$', 2)), ' ', '_') AS field,
           min(position) AS position
    FROM (SELECT file_id, unnest(cells) AS cell, generate_subscripts(cells, 1) AS position
          FROM panel_lines WHERE line_no = 0)
    WHERE position > 1 AND field IN ('open', 'high', 'low', 'close', 'adj_close', 'volume')
    GROUP BY ALL
), panel_bars AS (
    SELECT file_id, line_no::INT AS line_no, ticker, delivered_on,
           TRY_CAST(regexp_extract(first_cell, '^\d{4}-\d{2}-\d{2}') AS DATE) AS date,
           max(value) FILTER (field = 'open') AS open, max(value) FILTER (field = 'high') AS high,
           max(value) FILTER (field = 'low') AS low, max(value) FILTER (field = 'close') AS close,
           max(value) FILTER (field = 'adj_close') AS adj_close,
           max(value) FILTER (field = 'volume') AS volume,
           bool_or(field = 'adj_close') AS has_adj_close
    FROM (SELECT * EXCLUDE (cells), cells[1] AS first_cell,
                 TRY_CAST(regexp_extract(cells[position], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS value
          FROM panel_lines JOIN panel_columns USING (file_id) WHERE line_no > 0)
    GROUP BY ALL
), live_rows AS (
    SELECT DISTINCT bar_id, ticker, source, bar_time, bar_time::DATE AS date,
           if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high, if(isnan(low), NULL, low) AS low,
           if(isnan(close), NULL, close) AS close, if(isnan(volume), NULL, volume) AS volume, received_at
    FROM intraday_bars
), live_bars AS (
    SELECT *
    FROM live_rows
    WHERE bar_time IS NOT NULL AND close IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, source, bar_time ORDER BY received_at DESC, bar_id DESC) = 1
), notices AS (
    SELECT ticker, action_type, ex_date, amount
    FROM corporate_actions
    QUALIFY action_id = max(action_id) OVER (PARTITION BY ticker, action_type, ex_date)
        AND amount > 0 AND NOT isnan(amount)
), successors AS (
    SELECT ticker, arg_max(new_ticker, (ex_date, action_id)) AS successor
    FROM corporate_actions
    WHERE action_type = 'rename' AND ex_date IS NOT NULL AND new_ticker IS NOT NULL
    GROUP BY ticker
), symbol_chains AS (
    WITH RECURSIVE walks AS (
        SELECT ticker, successor, [ticker] AS passed FROM successors
        UNION ALL
        SELECT walks.ticker, onward.successor, list_append(passed, onward.ticker)
        FROM walks JOIN successors onward ON onward.ticker = walks.successor
        WHERE NOT list_contains(passed, onward.ticker)
    )
    SELECT ticker, successor AS current_ticker, len(passed)::INT AS hops
    FROM walks
    WHERE successor NOT IN (SELECT ticker FROM successors)
)
