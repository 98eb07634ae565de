WITH profiles AS (
    SELECT
        lower(stock_symbol) AS stock_symbol,
        arg_max_null(nullif(lower(info['shortName']), ''), ingest_seq) AS company_name
    FROM company_profiles
    WHERE stock_symbol <> ''
    GROUP BY ALL
),
companies AS (
    SELECT stock_symbol, company_name FROM profiles
    UNION ALL
    SELECT stock_symbol, company_name FROM dim_company ANTI JOIN profiles USING (stock_symbol)
),
landed AS (
    SELECT
        stock_symbol,
        date_trunc('second', datetime + INTERVAL 500 MILLISECOND) AS price_time,
        try_cast(open::VARCHAR AS DECIMAL(18, 6)) AS open_price
    FROM prices_long
    JOIN companies ON upper(trim(ticker, ' ')) = upper(trim(stock_symbol, ' '))
    WHERE trim(ticker, ' ') <> '' AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_symbol, price_time ORDER BY ingest_seq DESC) = 1
),
bars AS (
    SELECT stock_symbol, price_time, open_price FROM landed
    UNION ALL
    SELECT stock_symbol, price_time, open_price
    FROM fact_price_intraday
    JOIN dim_company USING (stock_sk)
    ANTI JOIN landed USING (stock_symbol, price_time)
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
        round(quantile_cont(open_price::DOUBLE, 0.95), 8) AS open_price_p95
    FROM bars JOIN companies USING (stock_symbol)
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
    rank() OVER (ORDER BY avg_open DESC NULLS FIRST) AS rank_highest_avg,
    rank() OVER (ORDER BY open_price_p5 NULLS LAST) AS rank_lowest_p5,
    sign(excess) * sign(base) * ((20000 * abs(excess) + abs(base)) // (2 * abs(base))) / 100
        AS hourly_return
FROM compared
WHERE hour_start >= (SELECT max(hour_start) FROM hours) - INTERVAL 2 HOUR
