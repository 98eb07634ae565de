WITH neighbours AS (
    SELECT *, lead(fiscal_date) OVER (PARTITION BY stock_sk ORDER BY fiscal_date) AS next_date
    FROM (SELECT DISTINCT stock_sk, fiscal_date FROM fact_cashflow_quarterly)
    WHERE stock_sk IS NOT NULL
)
SELECT *, (date_diff('month', fiscal_date, next_date) + 1) // 3 - 1 AS missing_quarters
FROM neighbours
WHERE missing_quarters > 0
