WITH items AS (
    SELECT
        line_item,
        replace(upper(line_item), ' ', '_') AS column_name,
        count(DISTINCT ingest_seq) AS statements
    FROM cashflow_statements
    GROUP BY line_item
),
stored_names AS (
    SELECT upper(column_name) AS stored_name FROM (DESCRIBE fact_cashflow_quarterly)
)
SELECT
    line_item,
    column_name,
    CASE
        WHEN column_name IN ('CASH_FLOW_SK', 'INSERTED_AT') THEN 'managed'
        WHEN column_name IN ('STOCK_SK', 'STOCK_SYMBOL', 'FISCAL_DATE') THEN 'key'
        WHEN column_name IN (SELECT stored_name FROM stored_names) THEN 'stored'
        ELSE 'new'
    END AS kind,
    statements,
    count(*) OVER (PARTITION BY column_name) > 1 AS collides
FROM items
