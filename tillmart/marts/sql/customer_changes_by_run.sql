-- The staged customer changes as they stood at each of several load times.
-- uses: raw_documents
WITH seen AS (
    SELECT run_time, f['customer_id'] AS customer_id, nullif(f['loyalty_id'], '') AS loyalty_id,
           lower(trim(f['email'], ' ')) AS email, f['city'] AS city, f['country_code'] AS country_code,
           upper(f['segment']) AS segment, upper(f['loyalty_tier']) AS loyalty_tier,
           CASE f['marketing_consent'] WHEN 'true' THEN true WHEN 'false' THEN false END AS marketing_consent,
           TRY_CAST(regexp_extract(f['updated_at'], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') AS TIMESTAMP) AS updated_at
    FROM raw_documents
    JOIN (SELECT unnest(['2025-10-01 04:00', '2025-11-01 00:00', '2025-11-01 04:00', '2025-12-01 04:00',
                         '2026-01-01 04:00', '9999-12-31 00:00']::TIMESTAMP[]) AS run_time)
      ON epoch_us(_loaded_at) < epoch_us(run_time)
    WHERE table_name = 'crm_customer_docs' AND customer_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_time, customer_id, updated_at ORDER BY _loaded_at DESC, _file_name DESC, _file_row_number DESC) = 1
)
SELECT *, updated_at = max(updated_at) OVER (PARTITION BY run_time, customer_id) AS is_latest,
       [coalesce(value, '') FOR value IN [segment, loyalty_tier, city, country_code]] AS state
FROM seen
