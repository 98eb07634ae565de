WITH bars AS (
    SELECT stock_sk, stock_symbol, sector, price_time, open_price
    FROM fact_price_intraday
    JOIN dim_company USING (stock_sk)
),
ends AS (
    SELECT
        stock_sk,
        stock_symbol,
        sector,
        arg_min(open_price, price_time) AS first_open,
        arg_max(open_price, price_time) AS last_open,
        (first_open::DECIMAL(30, 6) * 1000000)::HUGEINT AS base,
        (last_open::DECIMAL(30, 6) * 1000000)::HUGEINT - base AS excess
    FROM bars
    WHERE open_price > 0
        AND price_time >= (SELECT date_trunc('hour', max(price_time)) FROM bars) - INTERVAL 2 HOUR
    GROUP BY stock_sk, stock_symbol, sector
    HAVING count(*) >= 2
),
moves AS (
    SELECT
        * EXCLUDE (base, excess),
        sign(excess) * ((20000 * abs(excess) + base) // (2 * base)) / 100 AS change_pct
    FROM ends
)
SELECT
    *,
    row_number() OVER (PARTITION BY sector ORDER BY change_pct DESC, stock_sk) AS gain_rank,
    row_number() OVER (PARTITION BY sector ORDER BY change_pct, stock_sk) AS loss_rank
FROM moves
QUALIFY gain_rank <= 5 OR loss_rank <= 5
