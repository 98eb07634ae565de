WITH companies AS (
    SELECT
        count(*) OVER (PARTITION BY upper(trim(stock_symbol, ' '))) > 1 AS is_twin,
        stock_sk IN (SELECT stock_sk FROM fact_price_intraday) AS has_bars,
        (stock_sk IN (SELECT stock_sk FROM fact_cashflow_quarterly)) IS TRUE AS has_cashflow
    FROM dim_company
),
quarters AS (
    SELECT
        company.stock_sk IS NULL AS is_orphan,
        count(*) OVER (PARTITION BY fact.stock_symbol, fiscal_date) > 1 AS is_repeated,
        fact.stock_symbol <> company.stock_symbol AS is_mismatched
    FROM fact_cashflow_quarterly AS fact
    LEFT JOIN dim_company AS company USING (stock_sk)
)
SELECT 'company_twin' AS check_name, count(*) AS checked, count(*) FILTER (is_twin) AS failed
FROM companies
UNION ALL
SELECT 'company_without_bars', count(*), count(*) FILTER (NOT has_bars) FROM companies
UNION ALL
SELECT 'company_without_cashflow', count(*), count(*) FILTER (NOT has_cashflow) FROM companies
UNION ALL
SELECT 'price_orphan', count(*), count(*) - count(stock_symbol)
FROM fact_price_intraday LEFT JOIN dim_company USING (stock_sk)
UNION ALL
SELECT 'cashflow_orphan', count(*), count(*) FILTER (is_orphan) FROM quarters
UNION ALL
SELECT 'cashflow_repeated_quarter', count(*), count(*) FILTER (is_repeated) FROM quarters
UNION ALL
SELECT 'cashflow_symbol_mismatch', count(*), count(*) FILTER (is_mismatched) FROM quarters
