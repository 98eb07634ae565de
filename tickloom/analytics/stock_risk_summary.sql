WITH steps AS (
    SELECT
        *,
        ln(close_price / lag(close_price) OVER in_time) AS step,
        1 - close_price / max(close_price) OVER in_time AS drawdown
    FROM fact_price_intraday
    WHERE close_price > 0
    WINDOW in_time AS (PARTITION BY stock_sk ORDER BY price_time)
)
SELECT
    stock_sk,
    count(*) AS closes,
    stddev_samp(step) AS volatility,
    max(drawdown) AS max_drawdown,
    arg_max(close_price, price_time) / arg_min(close_price, price_time) - 1 AS total_return
FROM steps
GROUP BY stock_sk
