-- uses: sales_fact_build
SELECT store_id, date_trunc('month', sale_date)::DATE AS month_start,
       count(DISTINCT customer_id) FILTER (customer_id <> '-1') AS customers
FROM sales_fact_build WHERE sale_date >= DATE '2025-01-01' GROUP BY ALL
