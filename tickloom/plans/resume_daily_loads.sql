WITH landed AS (
    SELECT
        stock_sk,
        date_trunc('second', datetime + INTERVAL 500 MILLISECOND) AS price_time,
        try_cast(open::VARCHAR AS DECIMAL(18, 6)) AS open_price,
        fetched_at::DATE AS load_date
    FROM prices_long
    JOIN dim_company ON upper(trim(ticker, ' ')) = upper(trim(stock_symbol, ' '))
    WHERE trim(ticker, ' ') <> '' AND datetime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stock_sk, price_time ORDER BY fetched_at::DATE DESC, ingest_seq DESC
    ) = 1
),
bars AS (
    SELECT * FROM landed
    UNION ALL BY NAME
    SELECT * FROM fact_price_intraday ANTI JOIN landed USING (stock_sk, price_time)
)
SELECT
    stock_sk,
    price_time::DATE AS price_date,
    count(*) AS bars,
    sum(open_price)::DOUBLE AS open_sum,
    max(load_date) AS last_load
FROM bars
GROUP BY ALL
