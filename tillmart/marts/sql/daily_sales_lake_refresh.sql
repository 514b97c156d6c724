-- uses: sales_fact_build
SELECT sale_date, store_id, store_region, sales_channel, sum(net_amount)::DECIMAL(18, 2) AS net_sales,
       sum(margin_amount)::DECIMAL(18, 2) AS margin, count(*) AS lines
FROM sales_fact_build GROUP BY ALL
