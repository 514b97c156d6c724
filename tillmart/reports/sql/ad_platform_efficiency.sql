-- uses: stage_ad_performance
SELECT *, clicks / nullif(impressions, 0) AS click_through_rate, spend / nullif(clicks, 0) AS cost_per_click
FROM (
    SELECT platform, sum(spend)::DECIMAL(18, 2) AS spend, sum(impressions)::BIGINT AS impressions,
           sum(clicks)::BIGINT AS clicks
    FROM stage_ad_performance GROUP BY platform
)
