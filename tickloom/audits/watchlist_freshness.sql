WITH totals AS (
    SELECT
        symbol,
        count(DISTINCT stock_sk) AS companies,
        count(price_time) AS bars,
        max(price_time) AS last_price_time
    FROM (SELECT DISTINCT upper(trim(stock_symbol, ' ')) AS symbol FROM watchlist)
    LEFT JOIN dim_company ON symbol = upper(trim(stock_symbol, ' '))
    LEFT JOIN fact_price_intraday USING (stock_sk)
    GROUP BY symbol
),
latest AS (
    SELECT max(price_time) FROM fact_price_intraday JOIN dim_company USING (stock_sk)
),
aged AS (
    SELECT *, date_diff('hour', last_price_time, (FROM latest)) AS hours_behind FROM totals
)
SELECT
    *,
    CASE
        WHEN companies = 0 THEN 'unknown'
        WHEN bars = 0 THEN 'no_bars'
        WHEN hours_behind = 0 THEN 'current'
        ELSE 'stale'
    END AS status
FROM aged
