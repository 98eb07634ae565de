WITH opens AS (
    SELECT * FROM fact_price_intraday WHERE open_price IS NOT NULL
),
grid AS (
    SELECT
        stock_sk,
        min(price_time) AS first_time,
        unnest(generate_series(
            time_bucket(INTERVAL 5 MINUTE, min(price_time)), max(price_time), INTERVAL 5 MINUTE
        )) AS grid_time
    FROM opens
    GROUP BY stock_sk, price_time::DATE
)
SELECT grid.stock_sk, grid_time, open_price, price_time AS source_time
FROM grid
ASOF JOIN opens ON grid.stock_sk = opens.stock_sk AND grid_time >= price_time
WHERE grid_time >= first_time
