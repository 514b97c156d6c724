-- uses: raw_documents
WITH changes AS (
    SELECT f['customer_id'] AS customer_id, nullif(f['loyalty_id'], '') AS loyalty_id,
           lower(trim(f['email'], ' ')) AS email, f['phone'] AS phone,
           f['first_name'] AS first_name, f['last_name'] AS last_name,
           TRY_CAST(regexp_extract(f['birth_date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS birth_date,
           f['city'] AS city, f['country_code'] AS country_code,
           upper(f['segment']) AS segment, upper(f['loyalty_tier']) AS loyalty_tier,
           CASE f['marketing_consent'] WHEN 'true' THEN true WHEN 'false' THEN false END AS marketing_consent,
           TRY_CAST(regexp_extract(f['created_at'], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') AS TIMESTAMP) AS created_at,
           TRY_CAST(regexp_extract(f['updated_at'], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') AS TIMESTAMP) AS updated_at,
           _loaded_at
    FROM raw_documents WHERE table_name = 'crm_customer_docs' AND customer_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, updated_at ORDER BY _loaded_at DESC, _file_name DESC, _file_row_number DESC) = 1
)
SELECT * EXCLUDE (_loaded_at), updated_at = max(updated_at) OVER (PARTITION BY customer_id) AS is_latest, _loaded_at
FROM changes
