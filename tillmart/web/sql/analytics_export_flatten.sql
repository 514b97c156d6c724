SELECT try_strptime(regexp_extract(event_date, '^\d{8}$'), '%Y%m%d')::DATE AS event_date,
       make_timestamptz(event_timestamp) AS event_ts, event_name, user_pseudo_id,
       [param.value.int_value FOR param IN event_params IF param.key = 'ga_session_id'][1] AS session_id,
       e.traffic_source.source AS traffic_source, e.traffic_source.medium AS traffic_medium,
       e.traffic_source.name AS traffic_campaign, device.category AS device_category, geo.country,
       ecommerce.transaction_id, ecommerce.purchase_revenue_in_usd AS purchase_revenue_usd
FROM site_analytics_events e
