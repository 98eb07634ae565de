WITH landed AS (
    SELECT DISTINCT
        ingest_seq,
        fetched_at,
        upper(trim(ticker, ' ')) AS symbol,
        date_trunc('second', datetime + INTERVAL 500 MILLISECOND) AS price_time,
        CASE WHEN NOT isnan(open) THEN open END AS open
    FROM prices_long
    WHERE symbol <> '' AND datetime IS NOT NULL
),
compared AS (
    SELECT
        fetched_at,
        (epoch_us(fetched_at) - epoch_us(price_time)) / 1e6 AS delay,
        row_number() OVER same_bar > 1 AS is_refetch,
        open IS DISTINCT FROM lag(open) OVER same_bar AS differs
    FROM landed
    WINDOW same_bar AS (PARTITION BY symbol, price_time ORDER BY ingest_seq)
)
SELECT
    date_trunc('hour', fetched_at) AS fetch_hour,
    count(*) AS deliveries,
    count(*) FILTER (is_refetch) AS refetches,
    count(*) FILTER (is_refetch AND differs) AS revised_opens,
    round(quantile_cont(delay, 0.5), 8) AS median_delay,
    round(quantile_cont(delay, 0.95), 8) AS p95_delay,
    max(delay) AS max_delay
FROM compared
GROUP BY fetch_hour
