-- uses: customer_dimension region_access_by_role pos_reconciliation lapsed_high_value_audience stage_pos_lines
WITH roles(role_name, areas, in_clear) AS (
    VALUES ('FR_REGION_QA_MANAGER', ['core', 'sales'], false),
           ('FR_ANALYST', ['core', 'sales', 'ops'], false),
           ('FR_MARKETING', ['core', 'sales', 'marketing'], true),
           ('FR_DATA_SCIENTIST', ['core', 'sales', 'marketing', 'ops', 'staging'], false),
           ('RETAIL_ENGINEER', ['core', 'sales', 'marketing', 'ops', 'staging', 'raw'], true)
), all_rows(table_name, area, email) AS (
    SELECT 'customer_dimension', 'core', email FROM customer_dimension
    UNION ALL SELECT 'lapsed_high_value_audience', 'marketing', email FROM lapsed_high_value_audience
    UNION ALL SELECT 'pos_reconciliation', 'ops', NULL FROM pos_reconciliation
    UNION ALL SELECT 'stage_pos_lines', 'staging', NULL FROM stage_pos_lines
    UNION ALL SELECT 'pos_sales_lines', 'raw', NULL FROM pos_sales_lines
)
SELECT role_name, table_name, list_contains(areas, area) AS allowed, CASE WHEN allowed THEN count(*) END AS visible_rows,
       CASE WHEN allowed AND area IN ('core', 'marketing')
            THEN count(DISTINCT if(in_clear, email, regexp_replace(email, '^[^@]+', '*****'))) END AS distinct_emails
FROM roles, all_rows
GROUP BY role_name, table_name, areas, area
UNION ALL
SELECT role_name, 'sales_fact_build', true, coalesce(sum(lines), 0)::BIGINT, NULL
FROM roles LEFT JOIN region_access_by_role USING (role_name)
GROUP BY role_name
