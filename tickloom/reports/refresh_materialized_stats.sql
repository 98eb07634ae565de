WITH landed AS (
    SELECT
        stock_sk,
        date_trunc('second', datetime + INTERVAL 500 MILLISECOND) AS price_time,
        try_cast(open::VARCHAR AS DECIMAL(18, 6)) AS open_price
    FROM prices_long
    JOIN dim_company ON upper(trim(ticker, ' ')) = upper(trim(stock_symbol, ' '))
    WHERE trim(ticker, ' ') <> '' AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_sk, price_time ORDER BY ingest_seq DESC) = 1
),
bars AS (
    SELECT * FROM landed
    UNION ALL BY NAME
    SELECT * FROM fact_price_intraday ANTI JOIN landed USING (stock_sk, price_time)
),
hours AS (
    SELECT
        stock_symbol,
        company_name,
        date_trunc('hour', price_time) AS hour_start,
        count(open_price) AS opens,
        (sum(open_price) * 1000000)::HUGEINT AS millionths,
        millionths / nullif(opens * 1e6, 0) AS avg_open,
        round(quantile_cont(open_price::DOUBLE, 0.05), 8) AS open_price_p5,
        round(quantile_cont(open_price::DOUBLE, 0.95), 8) AS open_price_p95
    FROM bars JOIN dim_company USING (stock_sk)
    GROUP BY ALL
),
stale AS (
    SELECT
        stock_symbol,
        date_trunc('hour', price_time) AS hour_start,
        (sum(open_price) * 1000000)::HUGEINT / nullif(count(open_price) * 1e6, 0) AS stale_avg_open
    FROM fact_price_intraday JOIN dim_company USING (stock_sk)
    GROUP BY ALL
)
SELECT
    stock_symbol,
    company_name,
    strftime(hour_start, '%Y-%m-%d %H:%M') AS price_hour,
    avg_open,
    open_price_p5,
    open_price_p95,
    stale_avg_open,
    stale.hour_start IS NULL AS is_new
FROM hours
LEFT JOIN stale USING (stock_symbol, hour_start)
