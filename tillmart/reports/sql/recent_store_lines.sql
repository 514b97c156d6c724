-- The fact rows of physical stores on the last 28 dates.
-- uses: sales_fact_build store_dimension
SELECT * FROM sales_fact_build
WHERE sale_date > (SELECT max(sale_date) FROM sales_fact_build) - 28
  AND store_id IN (SELECT store_id FROM store_dimension WHERE store_type = 'PHYSICAL')
