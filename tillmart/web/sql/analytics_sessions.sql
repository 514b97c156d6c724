-- uses: analytics_export_flatten
SELECT user_pseudo_id, session_id, min(event_ts) AS session_start, min(traffic_source) AS source,
       min(traffic_medium) AS medium, min(traffic_campaign) AS campaign,
       count(*) FILTER (event_name = 'purchase') AS purchases, count(*) AS events
FROM analytics_export_flatten GROUP BY ALL
