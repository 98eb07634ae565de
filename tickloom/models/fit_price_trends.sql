WITH points AS (
    SELECT
        stock_sk,
        price_time::DATE AS price_date,
        epoch(price_time - min(price_time) OVER (PARTITION BY stock_sk, price_date)) / 3600 AS x,
        open_price::DOUBLE AS y
    FROM fact_price_intraday
    WHERE open_price > 0
)
SELECT
    stock_sk,
    price_date,
    count(*) AS opens,
    if(abs(regr_slope(y, x)) <= 1e-9, 0, regr_slope(y, x)) AS slope,
    regr_intercept(y, x) AS intercept,
    CASE WHEN min(y) < max(y) THEN if(regr_r2(y, x) <= 1e-9, 0, regr_r2(y, x)) END AS r_squared
FROM points
GROUP BY stock_sk, price_date
HAVING count(*) >= 3
