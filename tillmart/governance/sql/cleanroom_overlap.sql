-- uses: cleanroom_customers judged_records
WITH matches AS (
    SELECT c AS customer, creative, count(DISTINCT email_sha256) OVER (PARTITION BY creative, segment) < 50 AS is_other
    FROM cleanroom_customers c JOIN (
        SELECT DISTINCT fields[1] AS email_sha256, fields[2] AS creative FROM judged_records
        WHERE feed = 'brand_exposure' AND file_path LIKE '%.csv' AND NOT is_bad
    ) USING (email_sha256)
), pooled AS (
    SELECT DISTINCT is_other, if(is_other, NULL, creative) AS creative, if(is_other, NULL, customer.segment) AS segment, customer
    FROM matches
)
SELECT is_other, creative, segment, count(DISTINCT customer.email_sha256) AS exposed_customers,
       count(DISTINCT customer.email_sha256) FILTER (customer.bought_brand) AS exposed_buyers,
       (exposed_buyers * 10000 // exposed_customers * 0.01)::DECIMAL(4, 1) AS conversion_pct,
       sum(customer.brand_spend)::DECIMAL(18, 2) AS brand_spend
FROM pooled GROUP BY is_other, creative, segment HAVING exposed_customers >= 50
