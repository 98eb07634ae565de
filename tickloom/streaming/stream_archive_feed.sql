SELECT
    if(datetime IS NOT NULL AND trim(ticker, ' ') <> '', 'archive', 'quarantine') AS destination,
    fetched_at::DATE AS fetch_date,
    count(DISTINCT ingest_seq) AS deliveries,
    min(ingest_seq) AS first_seq,
    max(ingest_seq) AS last_seq,
    count(DISTINCT ticker) AS tickers
FROM prices_long
GROUP BY ALL
