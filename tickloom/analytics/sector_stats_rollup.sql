SELECT
    date_trunc('hour', price_time) AS price_hour,
    CASE grouping(sector, industry) WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'market' END
        AS grain,
    sector,
    industry,
    count(DISTINCT stock_sk) AS stocks,
    count(*) AS bars,
    (sum(open_price) * 1000000)::HUGEINT / nullif(count(open_price) * 1e6, 0) AS avg_open,
    round(quantile_cont(open_price::DOUBLE, 0.05), 8) AS open_price_p5,
    round(quantile_cont(open_price::DOUBLE, 0.95), 8) AS open_price_p95
FROM fact_price_intraday
JOIN dim_company USING (stock_sk)
GROUP BY price_hour, ROLLUP (sector, industry)
