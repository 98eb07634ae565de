WITH hours AS (
    SELECT
        stock_symbol,
        date_trunc('hour', price_time) AS hour_start,
        count(open_price) AS opens,
        (sum(open_price) * 1000000)::HUGEINT AS millionths,
        millionths / nullif(opens * 1e6, 0) AS avg_open,
        round(quantile_cont(open_price::DOUBLE, 0.05), 8) AS open_price_p5
    FROM fact_price_intraday JOIN dim_company USING (stock_sk)
    WHERE open_price IS NOT NULL
    GROUP BY ALL
)
SELECT
    as_of_hour,
    stock_symbol,
    hour_start AS price_hour,
    avg_open,
    open_price_p5,
    rank() OVER (PARTITION BY as_of_hour ORDER BY avg_open DESC) AS rank_highest_avg,
    rank() OVER (PARTITION BY as_of_hour ORDER BY open_price_p5) AS rank_lowest_p5
FROM (SELECT DISTINCT hour_start AS as_of_hour FROM hours)
JOIN hours ON hour_start BETWEEN as_of_hour - INTERVAL 2 HOUR AND as_of_hour
QUALIFY rank_highest_avg <= 10 OR rank_lowest_p5 <= 10
