WITH counted AS (
    SELECT *, year(fiscal_date) * 12 + month(fiscal_date) AS month_number
    FROM fact_cashflow_quarterly
    WHERE stock_sk IS NOT NULL
    QUALIFY cash_flow_sk = max(cash_flow_sk) OVER (PARTITION BY stock_sk, month_number)
)
SELECT
    this.stock_sk,
    this.fiscal_date,
    count(*) AS quarters,
    if(count(part.operating_cash_flow) = 4, sum(part.operating_cash_flow), NULL)::DECIMAL(34, 2)
        AS ttm_operating,
    if(count(part.free_cash_flow) = 4, sum(part.free_cash_flow), NULL)::DECIMAL(34, 2) AS ttm_free,
    max((this.free_cash_flow - base.free_cash_flow) / nullif(abs(base.free_cash_flow), 0))
        AS free_growth
FROM counted AS this
JOIN counted AS part
    ON part.stock_sk = this.stock_sk AND this.month_number - part.month_number IN (0, 3, 6, 9)
LEFT JOIN counted AS base
    ON base.stock_sk = this.stock_sk AND base.month_number = this.month_number - 12
GROUP BY this.stock_sk, this.fiscal_date
