SELECT
    stock_symbol,
    company_name,
    strftime(price_time, '%Y-%m-%d %H:00') AS price_hour,
    (sum(open_price) * 1000000)::HUGEINT / nullif(count(open_price) * 1e6, 0) AS avg_open,
    round(quantile_cont(open_price::DOUBLE, 0.05), 8) AS open_price_p5,
    round(quantile_cont(open_price::DOUBLE, 0.95), 8) AS open_price_p95
FROM fact_price_intraday
JOIN dim_company USING (stock_sk)
GROUP BY ALL
