-- uses: stage_web_events customer_identity_map customer_dimension campaign_dimension
SELECT event_id AS touchpoint_id, strftime(event_ts, '%Y%m%d')::BIGINT AS date_key, event_ts AS touched_at, m.customer_id,
       coalesce(customer_sk, '-1') AS customer_sk, coalesce(campaign_sk, '-1') AS campaign_sk, utm_campaign AS campaign_id,
       CASE WHEN channel IN ('paid_search', 'paid_social', 'email', 'organic', 'direct', 'unattributed')
            THEN md5(channel) END AS channel_sk,
       channel AS channel_code, event_type, utm_source, utm_medium
FROM stage_web_events
JOIN customer_identity_map m ON identifier_type = 'EMAIL' AND identifier_value = customer_email
LEFT JOIN customer_dimension c ON c.customer_id = m.customer_id AND valid_from <= event_ts AND event_ts < valid_to
LEFT JOIN campaign_dimension d ON d.campaign_id = utm_campaign
WHERE channel IS NOT NULL AND event_type IN ('ad_click', 'email_open', 'page_view')
