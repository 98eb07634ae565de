WITH deliveries AS (
    SELECT lower(stock_symbol) AS symbol, fetched_at, nullif(lower(info['sector']), '') AS sector
    FROM profile_archive
    WHERE stock_symbol <> ''
    QUALIFY row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY ingest_seq DESC) = 1
)
SELECT
    deliveries.sector,
    price_time::DATE AS price_date,
    count(DISTINCT stock_sk) AS stocks,
    count(*) AS bars,
    sum(close_price::DOUBLE * volume) FILTER (close_price > 0 AND volume > 0) AS turnover,
    count(*) FILTER (deliveries.sector IS DISTINCT FROM dim_company.sector) AS reclassified_bars
FROM fact_price_intraday
JOIN dim_company USING (stock_sk)
ASOF LEFT JOIN deliveries ON stock_symbol = symbol AND price_time >= fetched_at
GROUP BY ALL
