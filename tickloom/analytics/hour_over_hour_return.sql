WITH hours AS (
    SELECT
        stock_symbol,
        date_trunc('hour', price_time) AS hour_start,
        count(open_price) AS opens,
        (sum(open_price) * 1000000)::HUGEINT AS millionths,
        millionths / nullif(opens * 1e6, 0) AS avg_open
    FROM fact_price_intraday JOIN dim_company USING (stock_sk)
    WHERE open_price IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        lag(hour_start) OVER in_time AS previous_hour,
        nullif(lag(millionths) OVER in_time * opens, 0) AS base,
        millionths * lag(opens) OVER in_time - base AS excess
    FROM hours
    WINDOW in_time AS (PARTITION BY stock_symbol ORDER BY hour_start)
)
SELECT
    stock_symbol,
    hour_start AS price_hour,
    avg_open,
    previous_hour,
    sign(excess) * sign(base) * ((20000 * abs(excess) + abs(base)) // (2 * abs(base))) / 100
        AS return_pct
FROM compared
