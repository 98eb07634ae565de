WITH closes AS (
    SELECT
        stock_sk,
        max(price_time) AS close_time,
        round(arg_max(close_price, price_time) * 1e6) AS close
    FROM fact_price_intraday
    WHERE close_price > 0
    GROUP BY stock_sk, price_time::DATE
),
moves AS (
    SELECT *, lag(close) OVER (PARTITION BY stock_sk ORDER BY close_time) / close AS implied_ratio
    FROM closes
),
splits AS (
    SELECT
        bars.stock_sk,
        price_time::DATE AS price_date,
        price_time AS split_time,
        stock_splits::DOUBLE AS recorded_ratio,
        product(stock_splits) OVER (PARTITION BY bars.stock_sk, close_time) AS expected_ratio,
        implied_ratio,
        close_time
    FROM (FROM fact_price_intraday WHERE stock_splits > 0) AS bars
    ASOF LEFT JOIN moves ON bars.stock_sk = moves.stock_sk AND price_time <= close_time
)
SELECT
    * EXCLUDE (close_time),
    CASE
        WHEN implied_ratio IS NULL THEN 'unchecked'
        WHEN implied_ratio > 1.4 * expected_ratio THEN 'mismatch'
        WHEN expected_ratio > 1.4 * implied_ratio THEN 'mismatch'
        WHEN expected_ratio > 1 AND implied_ratio * implied_ratio <= expected_ratio THEN 'mismatch'
        WHEN expected_ratio < 1 AND implied_ratio * implied_ratio >= expected_ratio THEN 'mismatch'
        ELSE 'confirmed'
    END AS finding
FROM splits
UNION ALL
SELECT stock_sk, close_time::DATE, NULL, NULL, 1, implied_ratio, 'unrecorded'
FROM moves ANTI JOIN splits USING (stock_sk, close_time)
WHERE implied_ratio > 1.4 OR 1 > 1.4 * implied_ratio
