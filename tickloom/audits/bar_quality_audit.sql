SELECT stock_sk, price_time, 'missing_price' AS fault FROM fact_price_intraday
WHERE open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL
UNION ALL
SELECT stock_sk, price_time, 'non_positive_price' FROM fact_price_intraday
WHERE open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
UNION ALL
SELECT stock_sk, price_time, 'high_below_low' FROM fact_price_intraday
WHERE high_price < low_price
UNION ALL
SELECT stock_sk, price_time, 'outside_range' FROM fact_price_intraday
WHERE low_price <= high_price
    AND (
        open_price NOT BETWEEN low_price AND high_price
        OR close_price NOT BETWEEN low_price AND high_price
    )
UNION ALL
SELECT stock_sk, price_time, 'bad_volume' FROM fact_price_intraday
WHERE volume IS NULL OR volume < 0
