WITH cells AS (
    SELECT
        ingest_seq,
        stock_symbol,
        replace(lower(line_item), ' ', '_') AS metric,
        try_cast(entry.key AS DATE) AS fiscal_date,
        CASE WHEN isfinite(entry.value) THEN entry.value END AS amount
    FROM (SELECT *, unnest(map_entries(amounts)) AS entry FROM cashflow_statements)
    WHERE strftime(fiscal_date, '%Y-%m-%d') = entry.key
        AND metric NOT IN ('cash_flow_sk', 'inserted_at', 'stock_sk', 'stock_symbol', 'fiscal_date')
),
landed AS (
    SELECT
        lower(stock_symbol) AS symbol,
        fiscal_date,
        metric,
        try_cast(amount::VARCHAR AS DECIMAL(24, 2)) AS landed_amount,
        ingest_seq
    FROM cells
    WHERE landed_amount IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, fiscal_date, metric ORDER BY ingest_seq DESC, landed_amount DESC
    ) = 1
),
stored_cells AS (
    FROM fact_cashflow_quarterly UNPIVOT INCLUDE NULLS (
        amount FOR metric IN (
            COLUMNS(* EXCLUDE (cash_flow_sk, stock_sk, stock_symbol, fiscal_date, inserted_at))
        )
    )
),
newest AS (
    SELECT stock_symbol AS symbol, fiscal_date, metric, amount AS stored_amount
    FROM stored_cells
    QUALIFY cash_flow_sk = max(cash_flow_sk) OVER (PARTITION BY stock_symbol, fiscal_date)
)
SELECT symbol AS stock_symbol, fiscal_date, metric, stored_amount, landed_amount, ingest_seq
FROM newest
JOIN landed USING (symbol, fiscal_date, metric)
WHERE stored_amount <> landed_amount
