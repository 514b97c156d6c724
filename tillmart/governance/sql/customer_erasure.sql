-- uses: judged_records raw_documents
WITH requested AS (
    SELECT fields[1] FROM judged_records WHERE feed = 'erasure_requests' AND file_path LIKE '%.csv' AND NOT is_bad
), held AS (
    SELECT nullif(trim(f['loyalty_id'], ' '), '') AS card, nullif(lower(trim(f['email'], ' ')), '') AS email
    FROM raw_documents WHERE table_name = 'crm_customer_docs' AND f['customer_id'] IN (FROM requested)
), counted(table_name, rows_before, rows_deleted, rows_blanked) AS (
    SELECT 'crm_customer_docs', count(*), count(*) FILTER (f['customer_id'] IN (FROM requested)), 0
    FROM raw_documents WHERE table_name = 'crm_customer_docs'
    UNION ALL SELECT 'review_docs', count(*), count(*) FILTER (f['customer_id'] IN (FROM requested)), 0
    FROM raw_documents WHERE table_name = 'review_docs'
    UNION ALL SELECT 'web_event_docs', count(*),
                     count(*) FILTER (lower(trim(f['customer_email'], ' ')) IN (SELECT email FROM held)), 0
    FROM raw_documents WHERE table_name = 'web_event_docs'
    UNION ALL SELECT 'pos_sales_lines', count(*), 0, count(*) FILTER (trim(loyalty_id, ' ') IN (SELECT card FROM held))
    FROM pos_sales_lines
    UNION ALL SELECT 'ecom_order_lines', count(*), 0,
                     count(*) FILTER (lower(trim(customer_email, ' ')) IN (SELECT email FROM held))
    FROM ecom_order_lines
)
SELECT *, rows_before - rows_deleted AS rows_after FROM counted
