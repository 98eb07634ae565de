WITH landed AS (
    SELECT
        stock_sk,
        date_trunc('second', datetime + INTERVAL 500 MILLISECOND) AS price_time,
        try_cast(open::VARCHAR AS DECIMAL(18, 6)) AS open_price,
        try_cast(high::VARCHAR AS DECIMAL(18, 6)) AS high_price,
        try_cast(low::VARCHAR AS DECIMAL(18, 6)) AS low_price,
        try_cast(close::VARCHAR AS DECIMAL(18, 6)) AS close_price,
        try_cast(round(volume) AS BIGINT) AS volume,
        try_cast(dividends::VARCHAR AS DECIMAL(18, 6)) AS dividends,
        try_cast(stock_splits::VARCHAR AS DECIMAL(18, 6)) AS stock_splits
    FROM prices_long
    JOIN dim_company ON upper(trim(ticker, ' ')) = upper(trim(stock_symbol, ' '))
    WHERE trim(ticker, ' ') <> '' AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_sk, price_time ORDER BY ingest_seq DESC) = 1
),
compared AS (
    SELECT
        stock_sk,
        price_time,
        kept.inserted_at IS NULL AS is_new,
        kept.open_price IS NOT DISTINCT FROM landed.open_price
            AND kept.high_price IS NOT DISTINCT FROM landed.high_price
            AND kept.low_price IS NOT DISTINCT FROM landed.low_price
            AND kept.close_price IS NOT DISTINCT FROM landed.close_price
            AND kept.volume IS NOT DISTINCT FROM landed.volume
            AND kept.dividends IS NOT DISTINCT FROM landed.dividends
            AND kept.stock_splits IS NOT DISTINCT FROM landed.stock_splits AS is_same,
        (kept.open_price IS NOT NULL AND landed.open_price IS NULL)
            OR (kept.high_price IS NOT NULL AND landed.high_price IS NULL)
            OR (kept.low_price IS NOT NULL AND landed.low_price IS NULL)
            OR (kept.close_price IS NOT NULL AND landed.close_price IS NULL)
            OR (kept.volume IS NOT NULL AND landed.volume IS NULL)
            OR (kept.dividends IS NOT NULL AND landed.dividends IS NULL)
            OR (kept.stock_splits IS NOT NULL AND landed.stock_splits IS NULL) AS is_blanked
    FROM landed
    LEFT JOIN fact_price_intraday AS kept USING (stock_sk, price_time)
)
SELECT
    stock_sk,
    price_time::DATE AS price_date,
    count(*) FILTER (is_new) AS inserted,
    count(*) FILTER (NOT is_new AND is_same) AS unchanged,
    count(*) FILTER (NOT is_new AND NOT is_same) AS changed,
    count(*) FILTER (is_blanked) AS blanked
FROM compared
GROUP BY ALL
