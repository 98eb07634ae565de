WITH closes AS (
    SELECT
        stock_sk,
        date_trunc('hour', price_time) AS hour_start,
        arg_max(close_price, price_time) AS close
    FROM fact_price_intraday
    WHERE close_price > 0
    GROUP BY ALL
),
moves AS (
    SELECT this.stock_sk, this.hour_start, ln(this.close / earlier.close) AS step
    FROM closes AS this
    JOIN closes AS earlier
        ON this.stock_sk = earlier.stock_sk
        AND this.hour_start = earlier.hour_start + INTERVAL 1 HOUR
),
paired AS (
    SELECT *, avg(step) OVER (PARTITION BY hour_start) AS market FROM moves
)
SELECT
    stock_sk,
    count(*) AS hours,
    CASE WHEN min(market) < max(market) THEN covar_samp(step, market) / var_samp(market) END
        AS beta,
    CASE WHEN min(market) < max(market) AND min(step) < max(step) THEN corr(step, market) END
        AS correlation
FROM paired
GROUP BY stock_sk
HAVING count(*) >= 3
