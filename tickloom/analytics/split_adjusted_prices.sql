SELECT
    stock_sk,
    price_time,
    coalesce(product(CASE WHEN stock_splits > 0 THEN stock_splits END) OVER later_bars, 1)
        AS split_factor,
    open_price / split_factor AS adj_open,
    close_price / split_factor AS adj_close,
    volume * split_factor AS adj_volume
FROM fact_price_intraday
WINDOW later_bars AS (
    PARTITION BY stock_sk ORDER BY price_time ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
)
