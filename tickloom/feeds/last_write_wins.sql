SELECT
    upper(trim(ticker, ' ')) AS symbol,
    date_trunc('second', datetime + INTERVAL 500 MILLISECOND) AS price_time,
    ingest_seq,
    CASE WHEN isfinite(close) THEN close END AS close,
    CASE WHEN isfinite(dividends) THEN dividends END AS dividends,
    CASE WHEN isfinite(high) THEN high END AS high,
    CASE WHEN isfinite(low) THEN low END AS low,
    CASE WHEN isfinite(open) THEN open END AS open,
    CASE WHEN isfinite(stock_splits) THEN stock_splits END AS stock_splits,
    CASE WHEN isfinite(volume) THEN volume END AS volume,
    count(*) OVER (PARTITION BY symbol, price_time) AS deliveries
FROM (SELECT DISTINCT * FROM prices_long)
WHERE symbol <> '' AND datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, price_time ORDER BY ingest_seq DESC) = 1
