-- uses: stage_pos_lines
SELECT row_number() OVER (ORDER BY sold_at NULLS LAST, transaction_id, line_no) AS history_no, transaction_id, line_no,
       sold_at::DATE AS sale_date, store_id, sku, quantity,
       (quantity * unit_price - discount_amount)::DECIMAL(14, 2) AS net_amount
FROM stage_pos_lines WHERE loyalty_id = 'L0012345'
