-- uses: inventory_daily_fact
SELECT store_id, as_of_date,
       coalesce(sum(closing_qty) FILTER (snapshot_date = as_of_date), 0)::DECIMAL(18, 2) AS closing_stock,
       count(*) FILTER (snapshot_date = as_of_date) AS skus_counted, sum(units_sold)::DECIMAL(18, 2) AS units_sold
FROM (SELECT *, max(snapshot_date) OVER () AS as_of_date FROM inventory_daily_fact) GROUP BY ALL
