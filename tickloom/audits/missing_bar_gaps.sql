WITH slots AS (
    SELECT DISTINCT stock_sk, time_bucket(INTERVAL 5 MINUTE, price_time) AS slot
    FROM fact_price_intraday
),
gaps AS (
    SELECT
        stock_sk,
        slot + INTERVAL 5 MINUTE AS gap_start,
        lead(slot) OVER (PARTITION BY stock_sk, slot::DATE ORDER BY slot) AS gap_end
    FROM slots
)
SELECT *, date_diff('minute', gap_start, gap_end) // 5 AS missing_bars
FROM gaps
WHERE gap_start < gap_end
