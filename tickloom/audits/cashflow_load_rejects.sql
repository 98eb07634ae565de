WITH counted AS (
    SELECT
        *,
        coalesce(len([
            label FOR label IN map_keys(amounts)
            IF strftime(try_cast(label AS DATE), '%Y-%m-%d') IS DISTINCT FROM label
        ]), 0) AS bad_dates
    FROM cashflow_statements
),
judged AS (
    SELECT
        ingest_seq,
        line_item,
        stock_symbol,
        CASE
            WHEN coalesce(stock_symbol, '') = '' THEN 'no_symbol'
            WHEN coalesce(cardinality(amounts), 0) = 0 THEN 'empty'
            WHEN lower(stock_symbol) NOT IN (SELECT stock_symbol FROM dim_company)
                THEN 'unknown_symbol'
            WHEN replace(lower(line_item), ' ', '_')
                IN ('cash_flow_sk', 'inserted_at', 'stock_sk', 'stock_symbol', 'fiscal_date')
                THEN 'reserved_name'
            WHEN bad_dates > 0 THEN 'bad_date'
        END AS reason,
        bad_dates
    FROM counted
)
SELECT DISTINCT * FROM judged WHERE reason IS NOT NULL
