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
)
SELECT * FROM melted
