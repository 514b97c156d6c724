-- uses: stage_customer_changes stage_order_lines stage_web_events
WITH known AS (
    SELECT identifier_type, identifier_value, min(customer_id) AS customer_id, 'CRM' AS customer_source
    FROM (
        SELECT customer_id, unnest(['CUSTOMER_ID', 'LOYALTY_ID', 'EMAIL']) AS identifier_type,
               unnest([customer_id, loyalty_id, email]) AS identifier_value
        FROM stage_customer_changes WHERE is_latest
    )
    WHERE identifier_value IS NOT NULL GROUP BY ALL
), strangers AS (
    (SELECT customer_email FROM stage_order_lines UNION SELECT customer_email FROM stage_web_events)
    EXCEPT SELECT identifier_value FROM known WHERE identifier_type = 'EMAIL'
)
SELECT * FROM known
UNION ALL
SELECT 'EMAIL', customer_email, 'G-' || left(md5(customer_email), 10), 'GUEST' FROM strangers WHERE customer_email IS NOT NULL
