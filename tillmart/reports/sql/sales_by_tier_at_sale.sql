-- uses: sales_fact_build customer_dimension
SELECT loyalty_tier, count(DISTINCT transaction_id) AS baskets, sum(net_amount)::DECIMAL(18, 2) AS net_sales
FROM sales_fact_build JOIN customer_dimension USING (customer_sk) GROUP BY ALL
