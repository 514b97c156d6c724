-- uses: sales_fact_build
SELECT unnest(['RETAIL_ENGINEER'] || CASE store_region
           WHEN 'KE' THEN ['FR_ANALYST', 'FR_MARKETING', 'FR_DATA_SCIENTIST']
           WHEN 'QA' THEN ['FR_REGION_QA_MANAGER', 'FR_MARKETING', 'FR_DATA_SCIENTIST'] ELSE [] END) AS role_name,
       store_region, count(*) AS lines, sum(net_amount)::DECIMAL(18, 2) AS net_sales
FROM sales_fact_build GROUP BY store_region
