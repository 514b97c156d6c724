-- uses: raw_documents
SELECT TRY_CAST(regexp_extract(f['date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS ad_date, lower(f['platform']) AS platform,
       f['campaign_id'] AS campaign_id, f['campaign_name'] AS campaign_name, f['ad_id'] AS ad_id, f['ad_name'] AS ad_name,
       TRY_CAST(regexp_extract(f['spend'], '^-?\d+(\.\d+)?$') AS DECIMAL(12, 2)) AS spend, f['currency'] AS currency,
       TRY_CAST(regexp_extract(f['impressions'], '^-?\d+$') AS BIGINT) AS impressions,
       TRY_CAST(regexp_extract(f['clicks'], '^-?\d+$') AS BIGINT) AS clicks,
       TRY_CAST(regexp_extract(f['conversions'], '^-?\d+$') AS BIGINT) AS conversions, _loaded_at
FROM raw_documents WHERE table_name = 'ad_performance_docs' AND ad_date IS NOT NULL AND ad_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ad_date, ad_id ORDER BY _loaded_at DESC, _file_name DESC, _file_row_number DESC) = 1
