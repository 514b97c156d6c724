SELECT order_id, order_line, web_customer_id, lower(trim(customer_email, ' ')) AS customer_email, sku, qty AS quantity,
       unit_price, coalesce(discount, 0) AS discount_amount, ordered_at, upper(order_status) AS order_status,
       ship_city, ship_country, upper(delivery_method) AS delivery_method, _file_name, _loaded_at
FROM ecom_order_lines WHERE order_id IS NOT NULL AND order_line IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_line ORDER BY _loaded_at DESC, _file_name DESC, _file_row_number DESC) = 1
