WITH times AS (
    SELECT DISTINCT
        upper(trim(ticker, ' ')) AS symbol,
        date_trunc('second', datetime + INTERVAL 500 MILLISECOND) AS price_time
    FROM prices_long
    WHERE symbol <> '' AND datetime IS NOT NULL
),
paused AS (
    SELECT *, price_time - lag(price_time) OVER (PARTITION BY symbol ORDER BY price_time) AS pause
    FROM times
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY symbol ORDER BY price_time)
            AS breaks_so_far
    FROM paused
)
SELECT symbol, min(price_time) AS session_start, max(price_time) AS session_end, count(*) AS bars
FROM numbered
GROUP BY symbol, breaks_so_far
