-- uses: sales_fact_build
SELECT sale_date, sum(net_amount)::DECIMAL(18, 2) AS net_sales
FROM sales_fact_build WHERE sale_date > (SELECT max(sale_date) FROM sales_fact_build) - 14 GROUP BY ALL
