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
winners AS (
    SELECT stock_sk, fiscal_date, metric, amount, ingest_seq
    FROM cells
    JOIN dim_company ON lower(cells.stock_symbol) = dim_company.stock_symbol
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY stock_sk, fiscal_date)
)
SELECT
    stock_sk,
    fiscal_date,
    metric,
    max(try_cast(amount::VARCHAR AS DECIMAL(24, 2))) AS amount,
    ingest_seq
FROM winners
WHERE try_cast(amount::VARCHAR AS DECIMAL(24, 2)) IS NOT NULL
GROUP BY ALL
