SELECT transaction_id, line_no, store_id, sku, qty AS quantity, unit_price, coalesce(discount, 0) AS discount_amount,
       nullif(trim(loyalty_id, ' '), '') AS loyalty_id, sold_at, nullif(trim(promo_code, ' '), '') AS promo_code,
       upper(tender_type) AS tender_type, transaction_id LIKE 'R-%' AS is_return, _file_name, _file_row_number, _loaded_at
FROM pos_sales_lines WHERE transaction_id IS NOT NULL AND line_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, line_no ORDER BY _loaded_at DESC, _file_name DESC, _file_row_number DESC) = 1
