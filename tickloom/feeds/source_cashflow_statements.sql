WITH bodies AS (
    SELECT DISTINCT ingest_seq, CASE WHEN json_valid(body) THEN body END AS doc
    FROM response_lines
    WHERE feed = 'statements'
),
good AS (
    SELECT
        ingest_seq,
        doc ->> 'stock_symbol' AS stock_symbol,
        doc ->> 'line_item' AS line_item,
        unnest(json_keys(doc, '$.amounts')) AS label,
        unnest(doc ->> '$.amounts.*') AS amount
    FROM bodies
    WHERE json_type(doc, '$.stock_symbol') = 'VARCHAR'
        AND json_type(doc, '$.line_item') = 'VARCHAR'
        AND json_type(doc, '$.amounts') = 'OBJECT'
        AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'], json_type(doc, '$.amounts.*'))
)
SELECT
    ingest_seq,
    stock_symbol,
    line_item,
    try_cast(label AS DATE) AS fiscal_date,
    amount::DOUBLE AS amount
FROM good
WHERE stock_symbol <> ''
    AND line_item <> ''
    AND strftime(fiscal_date, '%Y-%m-%d') = label
    AND upper(trim(stock_symbol, ' ')) IN (SELECT upper(trim(stock_symbol, ' ')) FROM watchlist)
