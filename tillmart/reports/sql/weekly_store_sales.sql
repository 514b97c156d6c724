-- uses: sales_fact_build
SELECT store_id, date_trunc('week', sale_date)::DATE AS week_start, sum(net_amount)::DECIMAL(18, 2) AS net_sales
FROM sales_fact_build WHERE sale_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-28' GROUP BY ALL
