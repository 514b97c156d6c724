-- uses: raw_documents
SELECT table_name, field, f[field] AS code, count(*) AS documents
FROM raw_documents JOIN (
    VALUES ('crm_customer_docs', 'segment'), ('crm_customer_docs', 'loyalty_tier'), ('ad_performance_docs', 'platform'),
           ('web_event_docs', 'event_type'), ('web_event_docs', 'channel'), ('review_docs', 'rating')
) coded(table_name, field) USING (table_name)
GROUP BY ALL
