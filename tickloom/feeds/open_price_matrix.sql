PIVOT (
    WITH polls AS (
        SELECT *, date_trunc('second', datetime + INTERVAL 500 MILLISECOND) AS price_time
        FROM prices_wide
    ),
    latest_bars AS (
        SELECT
            price_time,
            split_part(label, '__', 2) AS ticker,
            max(measure) FILTER (starts_with(label, 'open__') AND isfinite(measure)) AS open
        FROM (UNPIVOT polls ON COLUMNS('__') INTO NAME label VALUE measure)
        WHERE NOT isnan(measure)
        GROUP BY price_time, ticker, ingest_seq
        QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY price_time, ticker)
    )
    FROM (SELECT DISTINCT price_time FROM polls) LEFT JOIN latest_bars USING (price_time)
)
ON ticker USING max(open) GROUP BY price_time
