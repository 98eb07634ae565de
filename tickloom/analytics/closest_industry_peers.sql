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
members AS (
    SELECT * FROM moves JOIN dim_company USING (stock_sk)
),
candidates AS (
    SELECT
        own.stock_sk,
        peer.stock_sk AS peer_sk,
        count(*) AS hours,
        round(corr(own.step, peer.step), 6) AS correlation
    FROM members AS own
    JOIN members AS peer USING (industry, hour_start)
    WHERE own.stock_sk <> peer.stock_sk
    GROUP BY ALL
    HAVING count(*) >= 10 AND min(own.step) < max(own.step) AND min(peer.step) < max(peer.step)
)
SELECT
    stock_sk,
    row_number() OVER (PARTITION BY stock_sk ORDER BY correlation DESC, peer_sk) AS peer_rank,
    peer_sk,
    hours,
    correlation
FROM candidates
QUALIFY peer_rank <= 3
