-- uses: sales_fact_build
SELECT store_region, sum(net_amount)::DECIMAL(18, 2) AS net_sales
FROM sales_fact_build WHERE strftime(sale_date, '%Y-%m') = '2025-11' GROUP BY ALL
