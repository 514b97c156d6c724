-- uses: live_stock_stream product_dimension
SELECT store_id, s.sku, product_name, on_hand, units_sold_since_open, last_sale_at, on_hand <= 5 AS is_critical,
       row_number() OVER (PARTITION BY store_id ORDER BY on_hand, units_sold_since_open DESC, s.sku)::INTEGER AS stock_rank
FROM live_stock_stream s LEFT JOIN product_dimension p ON p.sku = s.sku AND is_current
WHERE on_hand <= 10 QUALIFY stock_rank <= 25
