WITH profiles AS (
    SELECT
        ingest_seq,
        lower(stock_symbol) AS stock_symbol,
        info,
        unnest([
            'company_name', 'address1', 'city', 'state', 'zip',
            'country', 'phone', 'website', 'industry', 'sector'
        ]) AS attribute
    FROM company_profiles
    WHERE stock_symbol <> ''
),
landed AS (
    SELECT DISTINCT
        ingest_seq,
        stock_symbol,
        attribute,
        nullif(lower(info[replace(attribute, 'company_name', 'shortName')]), '') AS new_value
    FROM profiles
),
stored_values AS (
    UNPIVOT dim_company
    ON COLUMNS(* EXCLUDE (stock_sk, stock_symbol, inserted_at))
    INTO NAME attribute VALUE stored_value
)
SELECT
    ingest_seq,
    stock_symbol,
    attribute,
    if(row_number() OVER in_order = 1, stored_value, lag(new_value) OVER in_order) AS old_value,
    new_value
FROM landed
LEFT JOIN stored_values USING (stock_symbol, attribute)
WINDOW in_order AS (PARTITION BY stock_symbol, attribute ORDER BY ingest_seq)
QUALIFY old_value IS DISTINCT FROM new_value
