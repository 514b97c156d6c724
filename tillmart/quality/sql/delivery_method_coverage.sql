SELECT ordered_at::DATE AS order_date, count(*) AS lines, count(delivery_method) AS lines_with_method
FROM ecom_order_lines GROUP BY ALL
