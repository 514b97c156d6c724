-- uses: analytics_export_flatten
SELECT event_date AS event_day, traffic_medium AS medium, count(*) FILTER (event_name = 'purchase') AS purchases,
       round(sum(purchase_revenue_usd) FILTER (isfinite(purchase_revenue_usd)), 2) AS revenue_usd
FROM analytics_export_flatten WHERE event_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' GROUP BY ALL
