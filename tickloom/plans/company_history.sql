WITH deliveries AS (
    SELECT
        lower(stock_symbol) AS symbol,
        fetched_at,
        {
            company_name: nullif(lower(info['shortName']), ''),
            address1: nullif(lower(info['address1']), ''),
            city: nullif(lower(info['city']), ''),
            state: nullif(lower(info['state']), ''),
            zip: nullif(lower(info['zip']), ''),
            country: nullif(lower(info['country']), ''),
            phone: nullif(lower(info['phone']), ''),
            website: nullif(lower(info['website']), ''),
            industry: nullif(lower(info['industry']), ''),
            sector: nullif(lower(info['sector']), '')
        } AS profile
    FROM profile_archive
    WHERE stock_symbol <> ''
    QUALIFY row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY ingest_seq DESC) = 1
),
starts AS (
    FROM deliveries
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY symbol ORDER BY fetched_at)
)
SELECT
    symbol AS stock_symbol,
    fetched_at AS valid_from,
    lead(fetched_at) OVER (PARTITION BY symbol ORDER BY fetched_at) AS valid_to,
    (SELECT min(stock_sk) FROM dim_company WHERE dim_company.stock_symbol = symbol) AS stock_sk,
    profile.*
FROM starts
