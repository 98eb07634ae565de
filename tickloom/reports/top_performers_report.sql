WITH hours AS (
    SELECT
        stock_symbol,
        company_name,
        date_trunc('hour', price_time) AS hour_start,
        count(open_price) AS opens,
        (sum(open_price) * 1000000)::HUGEINT AS millionths,
        millionths / nullif(opens * 1e6, 0) AS avg_open,
        round(quantile_cont(open_price::DOUBLE, 0.05), 8) AS open_price_p5,
        round(quantile_cont(open_price::DOUBLE, 0.95), 8) AS open_price_p95
    FROM fact_price_intraday JOIN dim_company USING (stock_sk)
    GROUP BY ALL
)
SELECT
    stock_symbol,
    company_name,
    strftime(hour_start, '%Y-%m-%d %H:%M') AS price_hour,
    avg_open,
    open_price_p5,
    rank() OVER (ORDER BY avg_open DESC NULLS FIRST) AS rank_highest_avg,
    rank() OVER (ORDER BY open_price_p5 NULLS LAST) AS rank_lowest_p5
FROM hours
WHERE hour_start >= (SELECT max(hour_start) FROM hours) - INTERVAL 2 HOUR
