WITH counted AS (
    SELECT
        stock_sk,
        date_trunc('quarter', fiscal_date)::DATE AS quarter_start,
        sector,
        free_cash_flow
    FROM fact_cashflow_quarterly
    JOIN dim_company USING (stock_sk)
    QUALIFY row_number() OVER (
        PARTITION BY stock_sk, quarter_start ORDER BY fiscal_date DESC, cash_flow_sk DESC
    ) = 1
)
SELECT
    *,
    rank() OVER (peer_group ORDER BY free_cash_flow DESC) AS sector_rank,
    count(*) OVER peer_group AS peers,
    median(free_cash_flow::DOUBLE) OVER peer_group AS sector_median
FROM counted
WHERE free_cash_flow IS NOT NULL
WINDOW peer_group AS (PARTITION BY quarter_start, sector)
