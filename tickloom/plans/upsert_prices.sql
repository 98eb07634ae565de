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
)
SELECT *, TIMESTAMPTZ '2024-03-16 00:00:00+00' AS inserted_at FROM landed
UNION ALL
SELECT * FROM fact_price_intraday ANTI JOIN landed USING (stock_sk, price_time)
