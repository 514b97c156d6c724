-- uses: sales_fact_build store_dimension
SELECT sales_channel, count(*) AS lines, count(*) FILTER (customer_sk = '-1') AS unknown_customers,
       (unknown_customers * 10000 // lines * 0.01)::DECIMAL(4, 1) AS pct_unknown_customer,
       count(*) FILTER (product_sk = '-1') AS unknown_products, count(*) - count(store_type) AS orphan_stores
FROM sales_fact_build LEFT JOIN store_dimension USING (store_sk) GROUP BY sales_channel
