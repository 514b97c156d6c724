-- Each series' units on the held-out days, beside the guess that repeats its last known week.
-- uses: sales_fact_build product_dimension
WITH sold AS (
    SELECT store_id, coalesce(category, 'UNKNOWN') AS category, sale_date, sum(quantity) AS units
    FROM sales_fact_build JOIN product_dimension USING (product_sk)
    WHERE sales_channel = 'STORE' AND store_id IS NOT NULL GROUP BY ALL
), held_out AS (
    SELECT store_id, category, unnest(range(14))::INTEGER AS ahead
    FROM sold WHERE sale_date < DATE '2025-12-18' GROUP BY store_id, category
)
SELECT store_id, category, DATE '2025-12-18' + ahead AS forecast_date,
       coalesce(sum(units) FILTER (sale_date = DATE '2025-12-18' + ahead), 0) AS actual_units,
       coalesce(sum(units) FILTER (sale_date = DATE '2025-12-11' + ahead % 7), 0) AS last_week_units
FROM held_out JOIN sold USING (store_id, category) GROUP BY store_id, category, ahead
