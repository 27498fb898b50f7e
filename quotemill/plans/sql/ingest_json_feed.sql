WITH objects AS (
    SELECT line_id, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS bar
    FROM feed_lines
    WHERE file_format = 'json'
), parsed AS (
    SELECT line_id, bar,
           CASE WHEN json_type(bar, '$.symbol') = 'VARCHAR'
                THEN nullif(upper(trim(bar ->> '$.symbol')), '') END AS ticker,
           TRY_CAST(regexp_extract(bar ->> '$.date', '^\d{4}-\d{2}-\d{2}') AS DATE) AS date,
           list_transform(
               json_extract_string(bar, ['$.quote.open', '$.quote.high', '$.quote.low', '$.quote.close', '$.volume']),
               lambda text: TRY_CAST(regexp_extract(text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
           ) AS numbers
    FROM objects
)
SELECT line_id, ticker, date, numbers[1] AS open, numbers[2] AS high, numbers[3] AS low,
       numbers[4] AS close, numbers[5] AS volume,
       CASE WHEN bar IS NULL THEN 'malformed' WHEN ticker IS NULL THEN 'no_ticker'
            WHEN date IS NULL THEN 'no_date' WHEN close IS NULL THEN 'no_close' END AS reject_reason
FROM parsed
