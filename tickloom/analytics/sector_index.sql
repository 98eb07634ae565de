WITH stock_days AS (
    SELECT
        stock_sk,
        sector,
        price_time::DATE AS price_date,
        arg_max(close_price, price_time) FILTER (close_price > 0) AS close,
        coalesce(sum(dividends) FILTER (dividends > 0), 0) AS paid,
        coalesce(product(stock_splits) FILTER (stock_splits > 0), 1) AS splits
    FROM fact_price_intraday
    JOIN dim_company USING (stock_sk)
    GROUP BY ALL
),
growths AS (
    SELECT
        *,
        (close + paid) * splits / lag(close) OVER (PARTITION BY stock_sk ORDER BY price_date)
            AS growth
    FROM stock_days
    WHERE close IS NOT NULL
)
SELECT
    sector,
    price_date,
    count(*) AS stocks,
    avg(growth) AS mean_growth,
    100 * product(avg(growth)) OVER (PARTITION BY sector ORDER BY price_date) AS index_level
FROM growths
WHERE growth IS NOT NULL
GROUP BY sector, price_date
