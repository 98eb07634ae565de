WITH polls AS (
    SELECT row_number() OVER () AS poll_row, * FROM prices_wide
),
wide_cells AS (
    SELECT *, split_part(label, '__', 1) AS metric, split_part(label, '__', 2) AS ticker
    FROM (UNPIVOT polls ON COLUMNS('__') INTO NAME label VALUE measure)
    WHERE NOT isnan(measure)
),
melted AS (
    SELECT
        ingest_seq,
        datetime,
        ticker,
        max(measure) FILTER (metric = 'close') AS close,
        max(measure) FILTER (metric = 'dividends') AS dividends,
        max(measure) FILTER (metric = 'high') AS high,
        max(measure) FILTER (metric = 'low') AS low,
        max(measure) FILTER (metric = 'open') AS open,
        max(measure) FILTER (metric = 'stock_splits') AS stock_splits,
        max(measure) FILTER (metric = 'volume') AS volume
    FROM wide_cells
    GROUP BY poll_row, ingest_seq, datetime, ticker
),
both_feeds AS (
    SELECT *, true AS is_wide FROM melted
    UNION ALL BY NAME
    SELECT *, false AS is_wide FROM prices_long
),
latest AS (
    SELECT
        is_wide,
        upper(trim(ticker, ' ')) AS symbol,
        date_trunc('second', datetime + INTERVAL 500 MILLISECOND) AS price_time,
        [
            if(isfinite(measure), measure, NULL)
            FOR measure IN [open, high, low, close, volume, dividends, stock_splits]
        ] AS measures
    FROM both_feeds
    WHERE symbol <> '' AND datetime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY is_wide, symbol, price_time ORDER BY ingest_seq DESC
    ) = 1
)
SELECT
    symbol,
    price_time::DATE AS price_date,
    count(*) FILTER (wide.measures = long.measures) AS agreeing,
    count(*) FILTER (wide.measures <> long.measures) AS conflicting,
    count(*) - count(long.measures) AS wide_only,
    count(*) - count(wide.measures) AS long_only,
    max(abs(wide.measures[1] - long.measures[1])) AS max_open_gap
FROM (FROM latest WHERE is_wide) AS wide
FULL JOIN (FROM latest WHERE NOT is_wide) AS long USING (symbol, price_time)
GROUP BY symbol, price_date
