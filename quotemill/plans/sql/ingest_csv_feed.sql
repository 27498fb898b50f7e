WITH split AS (
    SELECT line_id, len(regexp_extract_all(line, '"')) AS quotes,
           list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                          lambda field: regexp_replace(field, '^"(.*)"$', '\1')) AS fields
    FROM feed_lines
    WHERE file_format = 'csv'
), screened AS (
    SELECT line_id,
           CASE WHEN quotes IS NULL OR quotes % 2 = 1 OR len(fields) <> 7 THEN 'malformed'
                WHEN lower(fields[1]) = 'symbol' THEN 'header' END AS unreadable,
           CASE WHEN unreadable IS NULL THEN fields END AS cells
    FROM split
), parsed AS (
    SELECT line_id, unreadable, nullif(upper(trim(cells[1])), '') AS ticker,
           TRY_CAST(regexp_extract(cells[2], '^\d{4}-\d{2}-\d{2}') AS DATE) AS date,
           list_transform(
               cells[3:],
               lambda text: TRY_CAST(regexp_extract(text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
           ) AS numbers
    FROM screened
)
SELECT line_id, ticker, date, numbers[1] AS open, numbers[2] AS high, numbers[3] AS low,
       numbers[4] AS close, numbers[5] AS volume,
       CASE WHEN unreadable IS NOT NULL THEN unreadable WHEN ticker IS NULL THEN 'no_ticker'
            WHEN date IS NULL THEN 'no_date' WHEN close IS NULL THEN 'no_close' END AS reject_reason
FROM parsed
