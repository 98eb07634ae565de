SELECT
    stock_sk,
    price_time,
    count(open_price) OVER last_hour AS opens,
    (sum(open_price) OVER last_hour * 1000000)::HUGEINT / nullif(opens * 1e6, 0) AS mvg_avg_60min
FROM fact_price_intraday
WINDOW last_hour AS (PARTITION BY stock_sk ORDER BY price_time RANGE INTERVAL 60 MINUTE PRECEDING)
