WITH rekeyed AS (
    SELECT
        cash_flow_sk,
        coalesce(fact.stock_sk, company.stock_sk) AS stock_sk,
        stock_symbol,
        fiscal_date,
        free_cash_flow,
        CASE
            WHEN fact.stock_sk IS NOT NULL THEN 'intact'
            WHEN company.stock_sk IS NOT NULL THEN 'repaired'
            ELSE 'unresolved'
        END AS status
    FROM fact_cashflow_quarterly AS fact
    LEFT JOIN dim_company AS company USING (stock_symbol)
)
SELECT *, if(stock_sk IS NULL, 0, count(*) OVER same_quarter - 1) AS removed
FROM rekeyed
WINDOW same_quarter AS (PARTITION BY stock_sk, fiscal_date)
QUALIFY stock_sk IS NULL OR cash_flow_sk = max(cash_flow_sk) OVER same_quarter
