WITH cells AS (
    SELECT
        ingest_seq,
        stock_symbol,
        replace(lower(line_item), ' ', '_') AS metric,
        try_cast(entry.key AS DATE) AS fiscal_date,
        CASE WHEN isfinite(entry.value) THEN entry.value END AS amount
    FROM (SELECT *, unnest(map_entries(amounts)) AS entry FROM cashflow_statements)
    WHERE strftime(fiscal_date, '%Y-%m-%d') = entry.key
)
SELECT
    ingest_seq,
    stock_symbol,
    fiscal_date,
    max(amount) FILTER (metric = 'operating_cash_flow') AS operating_cash_flow,
    max(amount) FILTER (metric = 'investing_cash_flow') AS investing_cash_flow,
    max(amount) FILTER (metric = 'financing_cash_flow') AS financing_cash_flow,
    max(amount) FILTER (metric = 'capital_expenditure') AS capital_expenditure,
    max(amount) FILTER (metric = 'free_cash_flow') AS free_cash_flow,
    max(amount) FILTER (metric = 'net_income') AS net_income,
    count(DISTINCT metric) FILTER (amount IS NOT NULL) AS filled_items
FROM cells
GROUP BY ALL
