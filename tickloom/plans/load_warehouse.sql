WITH listed AS (
    SELECT upper(trim(stock_symbol, ' ')) FROM watchlist
),
profiles AS (
    SELECT
        lower(stock_symbol) AS stock_symbol,
        arg_max_null(nullif(lower(info['shortName']), ''), ingest_seq) AS company_name
    FROM company_profiles
    WHERE stock_symbol <> '' AND upper(trim(stock_symbol, ' ')) IN (FROM listed)
    GROUP BY ALL
),
companies AS (
    SELECT stock_symbol, company_name FROM profiles
    UNION ALL
    SELECT stock_symbol, company_name FROM dim_company ANTI JOIN profiles USING (stock_symbol)
),
statements AS (
    SELECT * FROM cashflow_statements
    WHERE cardinality(amounts) > 0 AND upper(trim(stock_symbol, ' ')) IN (FROM listed)
),
cells AS (
    SELECT
        ingest_seq,
        stock_symbol,
        replace(lower(line_item), ' ', '_') AS metric,
        try_cast(entry.key AS DATE) AS fiscal_date,
        CASE WHEN isfinite(entry.value) THEN entry.value END AS amount
    FROM (SELECT *, unnest(map_entries(amounts)) AS entry FROM statements)
    WHERE strftime(fiscal_date, '%Y-%m-%d') = entry.key
        AND metric NOT IN ('cash_flow_sk', 'inserted_at', 'stock_sk', 'stock_symbol', 'fiscal_date')
),
winners AS (
    SELECT
        lower(stock_symbol) AS symbol,
        fiscal_date,
        max(try_cast(amount::VARCHAR AS DECIMAL(24, 2))) FILTER (metric = 'free_cash_flow') AS flow
    FROM cells
    GROUP BY symbol, fiscal_date, ingest_seq
    QUALIFY row_number() OVER (PARTITION BY symbol, fiscal_date ORDER BY ingest_seq DESC) = 1
),
stored_quarters AS (
    SELECT dim_company.stock_symbol AS symbol, fiscal_date, free_cash_flow
    FROM fact_cashflow_quarterly
    JOIN dim_company USING (stock_sk)
),
named AS (
    SELECT replace(lower(line_item), ' ', '_') FROM statements
),
quarter_totals AS (
    SELECT
        symbol AS stock_symbol,
        count(*) AS quarters,
        sum(
            CASE
                WHEN winners.symbol IS NOT NULL AND 'free_cash_flow' IN (FROM named) THEN flow
                ELSE free_cash_flow
            END
        )::DOUBLE AS free_cash_flow_sum
    FROM stored_quarters
    FULL JOIN winners USING (symbol, fiscal_date)
    GROUP BY symbol
),
polls AS (
    SELECT row_number() OVER () AS poll_row, * FROM prices_wide
),
wide_cells AS (
    SELECT *, split_part(label, '__', 1) AS metric, split_part(label, '__', 2) AS ticker
    FROM (UNPIVOT polls ON COLUMNS('__') INTO NAME label VALUE measure)
    WHERE NOT isnan(measure)
),
melted AS (
    SELECT
        ingest_seq,
        datetime,
        ticker,
        max(measure) FILTER (metric = 'close') AS close,
        max(measure) FILTER (metric = 'dividends') AS dividends,
        max(measure) FILTER (metric = 'high') AS high,
        max(measure) FILTER (metric = 'low') AS low,
        max(measure) FILTER (metric = 'open') AS open,
        max(measure) FILTER (metric = 'stock_splits') AS stock_splits,
        max(measure) FILTER (metric = 'volume') AS volume
    FROM wide_cells
    GROUP BY poll_row, ingest_seq, datetime, ticker
),
both_feeds AS (
    SELECT *, 1 AS feed FROM melted
    UNION ALL BY NAME
    SELECT *, 2 AS feed FROM prices_long
),
landed AS (
    SELECT
        stock_symbol,
        date_trunc('second', datetime + INTERVAL 500 MILLISECOND) AS price_time,
        try_cast(open::VARCHAR AS DECIMAL(18, 6)) AS open_price
    FROM (FROM both_feeds WHERE upper(trim(ticker, ' ')) IN (FROM listed))
    JOIN companies ON upper(trim(ticker, ' ')) = upper(trim(stock_symbol, ' '))
    WHERE trim(ticker, ' ') <> '' AND datetime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stock_symbol, price_time ORDER BY feed DESC, ingest_seq DESC
    ) = 1
),
bars AS (
    SELECT stock_symbol, price_time, open_price FROM landed
    UNION ALL
    SELECT stock_symbol, price_time, open_price
    FROM fact_price_intraday
    JOIN dim_company USING (stock_sk)
    ANTI JOIN landed USING (stock_symbol, price_time)
),
bar_totals AS (
    SELECT
        stock_symbol,
        count(*) AS bars,
        sum(open_price)::DOUBLE AS open_sum,
        max(price_time) AS last_price_time
    FROM bars
    GROUP BY stock_symbol
)
SELECT
    stock_symbol,
    company_name,
    coalesce(quarters, 0) AS quarters,
    coalesce(bars, 0) AS bars,
    free_cash_flow_sum,
    open_sum,
    last_price_time
FROM companies
LEFT JOIN quarter_totals USING (stock_symbol)
LEFT JOIN bar_totals USING (stock_symbol)
