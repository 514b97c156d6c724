-- uses: stage_pos_lines stage_order_lines customer_identity_map
SELECT 'STORE' AS sales_channel, transaction_id, line_no, store_id, sku, quantity, unit_price, discount_amount,
       promo_code, sold_at, NULL::VARCHAR AS region_override, customer_id, _loaded_at
FROM stage_pos_lines LEFT JOIN customer_identity_map ON identifier_type = 'LOYALTY_ID' AND identifier_value = loyalty_id
UNION ALL
SELECT 'ONLINE', order_id, order_line, 'ONLINE', sku, if(order_status = 'RETURNED', -quantity, quantity), unit_price,
       if(order_status = 'RETURNED', -discount_amount, discount_amount), NULL, ordered_at, ship_country, customer_id,
       _loaded_at
FROM stage_order_lines LEFT JOIN customer_identity_map ON identifier_type = 'EMAIL' AND identifier_value = customer_email
WHERE order_status <> 'CANCELLED'
