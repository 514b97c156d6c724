-- uses: judged_records
WITH logs AS (
    SELECT feed, CASE WHEN NOT is_bad THEN record END::JSON AS doc FROM judged_records
    WHERE feed IN ('access_history', 'query_history') AND file_path LIKE '%.json'
), objects AS (
    SELECT doc, unnest(doc -> '$.base_objects_accessed[*]') AS accessed FROM logs WHERE feed = 'access_history'
), reads AS (
    SELECT doc ->> 'query_id' AS query_id, doc ->> 'user_name' AS user_name,
           TRY_CAST(regexp_extract(doc ->> 'query_start_time', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') || '+00' AS TIMESTAMPTZ)
               AS query_start_time,
           (doc ->> 'policies_referenced') IS NOT NULL AS policy_applied,
           unnest(accessed ->> '$.columns[*].columnName') AS column_name
    FROM objects WHERE (accessed ->> 'objectName') = 'CORE.DIM_CUSTOMER'
)
SELECT DISTINCT query_id, query_start_time, user_name, doc ->> 'role_name' AS role_name, column_name, policy_applied,
       left(doc ->> 'query_text', 120) AS query_excerpt
FROM reads JOIN logs ON feed = 'query_history' AND (doc ->> 'query_id') = query_id
WHERE column_name IN ('EMAIL', 'PHONE') AND query_start_time > TIMESTAMPTZ '2025-12-02 04:00:00+00'
