-- uses: sales_fact_build
SELECT store_region, sum(net_amount)::DECIMAL(18, 2) AS net_sales FROM sales_fact_build GROUP BY ALL
