SELECT transaction_id, line_no, count(*) AS copies, list_sort(list(DISTINCT _file_name)) AS files,
       min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at
FROM pos_sales_lines WHERE transaction_id IS NOT NULL AND line_no IS NOT NULL GROUP BY ALL HAVING copies > 1
