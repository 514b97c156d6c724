-- Every raw web event typed, redeliveries included.
-- uses: raw_documents
SELECT f['event_id'] AS event_id,
       TRY_CAST(regexp_extract(f['event_ts'], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') AS TIMESTAMP) AS event_ts,
       f['event_type'] AS event_type, f['anonymous_id'] AS anonymous_id,
       lower(trim(f['customer_email'], ' ')) AS customer_email, f['channel'] AS channel,
       f['utm_source'] AS utm_source, f['utm_medium'] AS utm_medium, f['utm_campaign'] AS utm_campaign,
       f['page'] AS page, f['order_id'] AS order_id, _file_name, _file_row_number, _loaded_at
FROM raw_documents WHERE table_name = 'web_event_docs'
