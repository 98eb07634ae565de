SELECT
    stock_symbol,
    company_name,
    strftime(bar.price_time, '%Y-%m-%d %H:%M:%S') AS price_time,
    open_price,
    (sum(open_price) OVER last_13 * 1000000)::HUGEINT
        / nullif(count(open_price) OVER last_13 * 1e6, 0) AS mvg_avg_1hr
FROM fact_price_intraday AS bar
JOIN dim_company USING (stock_sk)
WINDOW last_13 AS (PARTITION BY stock_sk ORDER BY bar.price_time ROWS 12 PRECEDING)
