WITH bodies AS (
    SELECT DISTINCT ingest_seq, CASE WHEN json_valid(body) THEN body END AS doc
    FROM response_lines
    WHERE feed = 'profiles'
),
latest AS (
    SELECT upper(trim(doc ->> 'stock_symbol', ' ')) AS symbol, ingest_seq, doc -> 'info' AS info
    FROM bodies
    WHERE json_type(doc, '$.stock_symbol') = 'VARCHAR'
        AND (doc ->> 'stock_symbol') <> ''
        AND coalesce(json_type(doc, '$.info'), 'NULL') IN ('OBJECT', 'NULL')
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ingest_seq DESC) = 1
)
SELECT DISTINCT
    stock_symbol,
    ingest_seq,
    info ->> 'shortName' AS company_name,
    info ->> 'address1' AS address1,
    info ->> 'city' AS city,
    info ->> 'state' AS state,
    info ->> 'zip' AS zip,
    info ->> 'country' AS country,
    info ->> 'phone' AS phone,
    info ->> 'website' AS website,
    info ->> 'industry' AS industry,
    info ->> 'sector' AS sector
FROM watchlist
LEFT JOIN latest ON symbol = upper(trim(stock_symbol, ' '))
