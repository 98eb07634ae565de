WITH dated AS (
    SELECT *, floor(epoch(inserted_at) / 86400) AS utc_day FROM fact_price_intraday
),
bars AS (
    SELECT *, utc_day = max(utc_day) OVER () AS is_new FROM dated
),
hours AS (
    SELECT
        stock_symbol,
        company_name,
        date_trunc('hour', price_time) AS hour_start,
        count(open_price) AS opens,
        (sum(open_price) * 1000000)::HUGEINT AS millionths,
        millionths / nullif(opens * 1e6, 0) AS avg_open,
        round(quantile_cont(open_price::DOUBLE, 0.05), 8) AS open_price_p5,
        round(quantile_cont(open_price::DOUBLE, 0.95), 8) AS open_price_p95,
        if(bool_and(is_new), 'insert', if(bool_or(is_new), 'update', 'keep')) AS action
    FROM bars JOIN dim_company USING (stock_sk)
    GROUP BY ALL
)
SELECT
    stock_symbol,
    company_name,
    strftime(hour_start, '%Y-%m-%d %H:%M') AS price_hour,
    avg_open,
    open_price_p5,
    open_price_p95,
    action
FROM hours
