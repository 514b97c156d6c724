-- uses: sales_fact_build
WITH per_table(table_name, readings) AS (
    SELECT 'pos_sales_lines', [
        ('*', 'row_count', count(*)::DOUBLE),
        ('_loaded_at', 'freshness', epoch(TIMESTAMP '2026-01-01 04:00') - epoch(max(_loaded_at))),
        ('store_id', 'null_count', count(*) - count(store_id)),
        ('loyalty_id', 'null_percent', 100 * avg((loyalty_id IS NULL)::INTEGER)),
        ('loyalty_id', 'blank_count', count(*) FILTER (trim(loyalty_id, ' ') = '')),
        ('loyalty_id', 'unique_count', count(DISTINCT loyalty_id))
    ] FROM pos_sales_lines
    UNION ALL SELECT 'sales_fact_build', [
        ('*', 'row_count', count(*)::DOUBLE),
        ('sales_line_key', 'duplicate_count', count(*) - count(DISTINCT sales_line_key)),
        ('store_region', 'null_count', count(*) - count(store_region)),
        ('net_amount', 'min', min(net_amount)), ('net_amount', 'max', max(net_amount)),
        ('net_amount', 'avg', avg(net_amount)), ('net_amount', 'stddev', stddev_samp(net_amount)),
        ('net_amount', 'negative_non_return', count(*) FILTER (net_amount < 0 AND NOT is_return))
    ] FROM sales_fact_build
)
SELECT table_name, r[1] AS column_name, r[2] AS metric, r[3] AS metric_value
FROM (SELECT table_name, unnest(readings) AS r FROM per_table)
