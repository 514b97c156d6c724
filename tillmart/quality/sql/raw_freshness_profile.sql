WITH profiles(table_name, row_count, files, last_load) AS (
    SELECT 'pos_sales_lines', count(*), count(DISTINCT _file_name), max(_loaded_at) FROM pos_sales_lines
    UNION ALL SELECT 'pos_control_totals', count(*), count(DISTINCT _file_name), max(_loaded_at) FROM pos_control_totals
    UNION ALL SELECT 'ecom_order_lines', count(*), count(DISTINCT _file_name), max(_loaded_at) FROM ecom_order_lines
    UNION ALL SELECT 'erp_products', count(*), count(DISTINCT _file_name), max(_loaded_at) FROM erp_products
    UNION ALL SELECT 'erp_stores', count(*), count(DISTINCT _file_name), max(_loaded_at) FROM erp_stores
    UNION ALL SELECT 'erp_inventory', count(*), count(DISTINCT _file_name), max(_loaded_at) FROM erp_inventory
    UNION ALL SELECT 'crm_customer_docs', count(*), count(DISTINCT _file_name), max(_loaded_at) FROM crm_customer_docs
    UNION ALL SELECT 'ad_performance_docs', count(*), count(DISTINCT _file_name), max(_loaded_at) FROM ad_performance_docs
    UNION ALL SELECT 'web_event_docs', count(*), count(DISTINCT _file_name), max(_loaded_at) FROM web_event_docs
    UNION ALL SELECT 'review_docs', count(*), count(DISTINCT _file_name), max(_loaded_at) FROM review_docs
)
SELECT *, (epoch(TIMESTAMP '2026-01-01 04:00') - epoch(last_load)) / 3600 AS age_hours,
       CASE WHEN table_name IN ('erp_products', 'erp_stores') THEN 'UNCHECKED'
            WHEN row_count = 0 OR age_hours > if(table_name = 'ad_performance_docs', 54, 50) THEN 'ERROR'
            WHEN age_hours > if(table_name = 'ad_performance_docs', 30, 26) THEN 'WARN' ELSE 'PASS' END AS status
FROM profiles
