WITH symbols AS (
    SELECT stock_symbol FROM dim_company
    UNION ALL
    (
        SELECT lower(stock_symbol) FROM company_profiles WHERE stock_symbol <> ''
        EXCEPT
        SELECT stock_symbol FROM dim_company
    )
),
matches AS (
    SELECT upper(trim(stock_symbol, ' ')) AS symbol, count(*) AS companies FROM symbols GROUP BY ALL
),
quarantined AS (
    SELECT DISTINCT ON (ingest_seq)
        *,
        nullif(upper(trim(ticker, ' ')), '') AS symbol,
        date_trunc('second', datetime + INTERVAL 500 MILLISECOND) AS price_time
    FROM prices_long
    WHERE symbol IS NULL
        OR datetime IS NULL
        OR symbol NOT IN (SELECT upper(trim(stock_symbol, ' ')) FROM dim_company)
),
judged AS (
    SELECT
        *,
        CASE
            WHEN price_time IS NULL OR companies IS NULL THEN 'rejected'
            WHEN ingest_seq < max(ingest_seq) OVER (PARTITION BY symbol, price_time)
                THEN 'superseded'
            ELSE 'loaded'
        END AS outcome
    FROM quarantined
    LEFT JOIN matches USING (symbol)
)
SELECT
    ingest_seq,
    ticker,
    price_time,
    coalesce(companies, 0) AS companies,
    outcome,
    if(outcome = 'loaded', try_cast(open::VARCHAR AS DECIMAL(18, 6)), NULL) AS open_price,
    if(outcome = 'loaded', try_cast(round(volume) AS BIGINT), NULL) AS volume
FROM judged
