WITH opens AS (
    SELECT *, date_trunc('hour', price_time) AS price_hour
    FROM fact_price_intraday
    WHERE open_price IS NOT NULL
),
bands AS (
    SELECT
        stock_sk,
        price_hour + INTERVAL 1 HOUR AS price_hour,
        quantile_cont(open_price::DOUBLE, 0.05)::DECIMAL(20, 8) AS low,
        quantile_cont(open_price::DOUBLE, 0.95)::DECIMAL(20, 8) AS high
    FROM opens
    GROUP BY ALL
)
SELECT
    stock_sk,
    price_hour,
    low::DOUBLE AS band_low,
    high::DOUBLE AS band_high,
    count(*) FILTER (open_price > high) AS bars_above,
    count(*) FILTER (open_price < low) AS bars_below,
    min(price_time) AS first_breakout
FROM opens
JOIN bands USING (stock_sk, price_hour)
WHERE open_price > high OR open_price < low
GROUP BY ALL
