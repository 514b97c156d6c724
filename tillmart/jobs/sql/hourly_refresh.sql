-- uses: rfm_segments
SELECT segment, count(*) AS customers, sum(monetary)::DECIMAL(28, 4) AS total_spend,
       ((sum(monetary) * 10000)::BIGINT // count(monetary) * 0.0001)::DECIMAL(18, 2) AS avg_spend
FROM rfm_segments GROUP BY segment
