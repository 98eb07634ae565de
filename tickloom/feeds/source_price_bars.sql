SELECT
    ingest_seq,
    datetime,
    ticker,
    CASE WHEN isfinite(close) THEN close END AS close,
    CASE WHEN isfinite(dividends) THEN dividends END AS dividends,
    CASE WHEN isfinite(high) THEN high END AS high,
    CASE WHEN isfinite(low) THEN low END AS low,
    CASE WHEN isfinite(open) THEN open END AS open,
    CASE WHEN isfinite(stock_splits) THEN stock_splits END AS stock_splits,
    CASE WHEN isfinite(volume) THEN volume END AS volume
FROM prices_long
WHERE datetime::DATE = (SELECT max(datetime)::DATE FROM prices_long)
    AND trim(ticker, ' ') <> ''
    AND upper(trim(ticker, ' ')) IN (SELECT upper(trim(stock_symbol, ' ')) FROM watchlist)
