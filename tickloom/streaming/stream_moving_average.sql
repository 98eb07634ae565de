WITH landed AS (
    SELECT
        stock_symbol,
        date_trunc('second', datetime + INTERVAL 500 MILLISECOND) AS price_time,
        try_cast(open::VARCHAR AS DECIMAL(18, 6)) AS open_price
    FROM prices_long
    JOIN dim_company ON upper(trim(ticker, ' ')) = upper(trim(stock_symbol, ' '))
    WHERE trim(ticker, ' ') <> '' AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_symbol, price_time ORDER BY ingest_seq DESC) = 1
),
last_13 AS (
    SELECT * FROM landed
    QUALIFY row_number() OVER (PARTITION BY stock_symbol ORDER BY price_time DESC) <= 13
)
SELECT
    stock_symbol,
    max(price_time) AS price_time,
    arg_max_null(open_price, price_time) AS open_price,
    count(*) AS bars,
    (sum(open_price) * 1000000)::HUGEINT / nullif(count(open_price) * 1e6, 0) AS mvg_avg_1hr
FROM last_13
GROUP BY stock_symbol
