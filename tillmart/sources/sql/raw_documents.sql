-- The rows of the four raw JSON tables. doc is set for JSON objects, and f maps their keys to scalar texts.
WITH everything AS (
    SELECT 'crm_customer_docs' AS table_name, * FROM crm_customer_docs
    UNION ALL SELECT 'ad_performance_docs', * FROM ad_performance_docs
    UNION ALL SELECT 'web_event_docs', * FROM web_event_docs
    UNION ALL SELECT 'review_docs', * FROM review_docs
), objects AS (
    SELECT *, CASE WHEN json_valid(v) AND regexp_matches(v, '^\s*\{') THEN v END::JSON AS doc FROM everything
)
SELECT *, map_from_entries([
    (entry.key, entry.value ->> '$') FOR entry IN map_entries(doc::MAP(VARCHAR, JSON))
    IF json_type(entry.value) NOT IN ('OBJECT', 'ARRAY')
]) AS f
FROM objects
