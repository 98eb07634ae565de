WITH counted AS (
    SELECT * FROM fact_cashflow_quarterly
    QUALIFY cash_flow_sk = max(cash_flow_sk) OVER (PARTITION BY stock_sk, fiscal_date)
)
SELECT
    bar.stock_sk,
    price_time,
    open_price,
    fiscal_date,
    operating_cash_flow,
    free_cash_flow,
    price_time::DATE - fiscal_date AS age_days
FROM fact_price_intraday AS bar
ASOF LEFT JOIN counted ON bar.stock_sk = counted.stock_sk AND price_time::DATE > fiscal_date
