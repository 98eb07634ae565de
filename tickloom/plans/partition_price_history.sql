SELECT
    price_time::DATE AS price_date,
    count(*) AS bars,
    count(DISTINCT stock_sk) AS stocks,
    min(price_time) AS first_time,
    max(price_time) AS last_time,
    count(*) - count(open_price) AS null_opens,
    sum(open_price)::DECIMAL(28, 6) AS open_sum,
    try_cast(sum(volume) AS BIGINT) AS volume
FROM fact_price_intraday
GROUP BY price_date
