WITH key_map AS (
    SELECT stock_sk, min(stock_sk) OVER (PARTITION BY upper(trim(stock_symbol, ' '))) AS survivor
    FROM dim_company
),
moved AS (
    SELECT
        coalesce(survivor, stock_sk) AS new_sk,
        price_time,
        stock_sk AS source_sk,
        open_price,
        inserted_at
    FROM fact_price_intraday
    LEFT JOIN key_map USING (stock_sk)
)
SELECT new_sk AS stock_sk, price_time, source_sk, open_price, count(*) OVER same_bar AS copies
FROM moved
WINDOW same_bar AS (PARTITION BY new_sk, price_time)
QUALIFY row_number() OVER (same_bar ORDER BY inserted_at DESC, source_sk) = 1
