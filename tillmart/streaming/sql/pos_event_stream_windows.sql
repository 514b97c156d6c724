SELECT store_id, date_trunc('hour', sold_at) AS window_start, date_trunc('hour', sold_at) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT (transaction_id, line_no)) AS lines, count(DISTINCT transaction_id) AS baskets,
       count(DISTINCT transaction_id) FILTER (transaction_id LIKE 'R-%') AS return_baskets
FROM pos_sales_lines WHERE transaction_id IS NOT NULL AND line_no IS NOT NULL AND sold_at IS NOT NULL
GROUP BY ALL
