SELECT transaction_id, line_no, store_id, sku, qty, unit_price, discount, loyalty_id, sold_at, _loaded_at
FROM pos_sales_lines WHERE transaction_id IS NOT NULL AND line_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, line_no ORDER BY _loaded_at DESC, _file_name DESC, _file_row_number DESC) = 1
