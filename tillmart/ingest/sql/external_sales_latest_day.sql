-- uses: landed_sales_lines
SELECT file_date AS business_date, store_id, count(*) AS records,
       sum(qty::DECIMAL(20, 2) * unit_price - discount)::DECIMAL(28, 4) AS net_sales
FROM (SELECT * FROM landed_sales_lines WHERE starts_with(_file_name, 'pos_sales/') QUALIFY file_date = max(file_date) OVER ())
GROUP BY file_date, store_id
