-- uses: sales_fact_build product_dimension
SELECT if(brand = 'Orvella', 'PARTNER_A', 'PARTNER_B') AS partner, date_trunc('week', sale_date)::DATE AS week_start,
       brand, category, store_region, sales_channel, count(DISTINCT transaction_id) AS baskets,
       sum(quantity)::DECIMAL(18, 2) AS units, sum(net_amount)::DECIMAL(18, 2) AS net_sales
FROM sales_fact_build JOIN product_dimension USING (product_sk) WHERE brand IN ('Orvella', 'Tazmiro', 'Nimbrel') GROUP BY ALL
