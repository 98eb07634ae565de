SELECT
    stock_sk,
    price_time::DATE AS price_date,
    count(*) AS bars,
    arg_min(open_price, price_time) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    arg_max(close_price, price_time) AS close_price,
    try_cast(sum(volume) AS BIGINT) AS volume,
    sum(dividends)::DECIMAL(28, 6) AS dividends,
    sum(close_price::DOUBLE * volume) FILTER (volume > 0)
        / sum(volume) FILTER (volume > 0 AND close_price IS NOT NULL) AS vwap
FROM fact_price_intraday
GROUP BY stock_sk, price_date
