-- uses: sales_fact_build customer_dimension product_dimension
SELECT sha256(email) AS email_sha256, segment, country_code,
       coalesce(sum(net_amount) FILTER (brand = 'Orvella'), 0)::DECIMAL(18, 2) AS brand_spend,
       count(*) FILTER (brand = 'Orvella') > 0 AS bought_brand
FROM sales_fact_build JOIN customer_dimension USING (customer_sk) JOIN product_dimension USING (product_sk)
WHERE email IS NOT NULL AND sale_date >= (SELECT max(sale_date) FROM sales_fact_build) - 90 GROUP BY ALL
