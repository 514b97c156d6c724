-- uses: raw_documents
WITH RECURSIVE walk(table_name, path, value) AS (
    SELECT table_name, NULL::VARCHAR, doc FROM raw_documents WHERE doc IS NOT NULL
    UNION ALL
    SELECT table_name, child.path, child.value FROM (
        SELECT table_name, unnest(CASE json_type(value)
            WHEN 'ARRAY' THEN [{'path': path || '[]', 'value': item} FOR item IN json_extract(value, '$[*]')]
            WHEN 'OBJECT' THEN [
                {'path': concat_ws('.', path, entry.key), 'value': entry.value}
                FOR entry IN map_entries(value::MAP(VARCHAR, JSON))
            ]
        END) AS child FROM walk
    )
)
SELECT table_name, path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'STRING'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'NUMBER'
            ELSE coalesce(json_type(value), 'NULL') END AS value_type,
       count(*) AS occurrences
FROM walk WHERE path IS NOT NULL GROUP BY ALL
