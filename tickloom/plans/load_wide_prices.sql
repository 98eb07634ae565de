WITH polls AS (
    SELECT row_number() OVER () AS poll_row, * FROM prices_wide
),
wide_cells AS (
    SELECT *, split_part(label, '__', 1) AS metric, split_part(label, '__', 2) AS ticker
    FROM (UNPIVOT polls ON COLUMNS('__') INTO NAME label VALUE measure)
    WHERE NOT isnan(measure)
),
melted AS (
    SELECT
        ingest_seq,
        datetime,
        ticker,
        max(measure) FILTER (metric = 'close') AS close,
        max(measure) FILTER (metric = 'dividends') AS dividends,
        max(measure) FILTER (metric = 'high') AS high,
        max(measure) FILTER (metric = 'low') AS low,
        max(measure) FILTER (metric = 'open') AS open,
        max(measure) FILTER (metric = 'stock_splits') AS stock_splits,
        max(measure) FILTER (metric = 'volume') AS volume
    FROM wide_cells
    GROUP BY poll_row, ingest_seq, datetime, ticker
),
landed AS (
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
    FROM melted
    JOIN dim_company ON upper(trim(ticker, ' ')) = upper(trim(stock_symbol, ' '))
    WHERE trim(ticker, ' ') <> '' AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_sk, price_time ORDER BY ingest_seq DESC) = 1
)
SELECT landed.*, CASE WHEN inserted_at IS NULL THEN 'insert' ELSE 'update' END AS action
FROM landed
LEFT JOIN fact_price_intraday USING (stock_sk, price_time)
