-- uses: sales_fact_build product_dimension
SELECT category, sum(net_amount)::DECIMAL(18, 2) AS net_sales, sum(net_amount - cost_amount)::DECIMAL(18, 2) AS margin
FROM sales_fact_build JOIN product_dimension USING (product_sk)
WHERE sale_date BETWEEN DATE '2025-11-24' AND DATE '2025-11-30' GROUP BY ALL
