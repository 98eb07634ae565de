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
),
latest AS (
    SELECT * FROM hours WHERE hour_start = (SELECT max(hour_start) FROM hours)
),
compared AS (
    SELECT
        hours.*,
        latest.avg_open AS latest_avg_open,
        nullif(latest.millionths * hours.opens, 0) AS base,
        hours.millionths * latest.opens - base AS excess
    FROM hours
    LEFT JOIN latest USING (stock_symbol)
)
SELECT
    stock_symbol,
    company_name,
    strftime(hour_start, '%Y-%m-%d %H:%M') AS price_hour,
    avg_open,
    open_price_p5,
    open_price_p95,
    latest_avg_open,
    sign(excess) * sign(base) * ((20000 * abs(excess) + abs(base)) // (2 * abs(base))) / 100
        AS hourly_return
FROM compared
