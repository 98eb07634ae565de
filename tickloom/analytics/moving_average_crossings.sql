WITH averaged AS (
    SELECT
        stock_sk,
        price_time,
        open_price,
        (sum(open_price) OVER last_13 * 1000000)::HUGEINT
            / nullif(count(open_price) OVER last_13 * 1e6, 0) AS mvg_avg_1hr,
        sign(open_price * count(open_price) OVER last_13 - sum(open_price) OVER last_13) AS side
    FROM fact_price_intraday
    WINDOW last_13 AS (PARTITION BY stock_sk ORDER BY price_time ROWS 12 PRECEDING)
)
SELECT * EXCLUDE (side), if(side > 0, 'up', 'down') AS direction
FROM averaged
WHERE side <> 0
QUALIFY side <> lag(side) OVER (PARTITION BY stock_sk ORDER BY price_time)
