WITH sums AS (
    SELECT
        cash_flow_sk,
        unnest(['free_cash_flow', 'changes_in_cash', 'end_cash_position']) AS metric,
        stock_symbol,
        fiscal_date,
        unnest([free_cash_flow, changes_in_cash, end_cash_position]) AS reported,
        unnest([
            operating_cash_flow + capital_expenditure,
            operating_cash_flow + investing_cash_flow + financing_cash_flow,
            beginning_cash_position + changes_in_cash
        ]) AS expected
    FROM fact_cashflow_quarterly
)
SELECT * FROM sums WHERE abs(reported - expected) >= 0.01
