WITH known AS (
    SELECT upper(trim(stock_symbol, ' ')) FROM dim_company
),
judged AS (
    SELECT
        ingest_seq,
        ticker,
        datetime,
        CASE
            WHEN coalesce(trim(ticker, ' '), '') = '' THEN 'no_ticker'
            WHEN datetime IS NULL THEN 'no_time'
            WHEN upper(trim(ticker, ' ')) NOT IN (FROM known) THEN 'unknown_ticker'
        END AS reason
    FROM prices_long
)
SELECT DISTINCT * FROM judged WHERE reason IS NOT NULL
