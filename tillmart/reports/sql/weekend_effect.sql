-- uses: sales_fact_build
SELECT store_region, isodow(sale_date) IN (6, if(store_region = 'KE', 7, 5)) AS is_weekend, count(*) AS trading_days,
       ((sum(net) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(18, 2) AS avg_daily_net
FROM (SELECT store_region, sale_date, sum(net_amount) AS net FROM sales_fact_build GROUP BY ALL)
WHERE store_region IN ('KE', 'QA') AND year(sale_date) BETWEEN 2024 AND 2027 AND net IS NOT NULL
GROUP BY ALL
