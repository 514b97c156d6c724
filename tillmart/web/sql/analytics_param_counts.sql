SELECT event_name, param.key AS param_key, count(*) AS entries
FROM (SELECT event_name, unnest(event_params) AS param FROM site_analytics_events) GROUP BY ALL
