-- uses: stage_pos_lines
SELECT r.transaction_id, r.line_no, r.loyalty_id, r.sku, r.sold_at AS returned_at, s.transaction_id AS sale_transaction_id,
       s.line_no AS sale_line_no, s.sold_at, (r.sold_at::DATE - s.sold_at::DATE)::INTEGER AS days_to_return
FROM stage_pos_lines r LEFT JOIN stage_pos_lines s
  ON NOT s.is_return AND s.quantity > 0 AND s.loyalty_id = r.loyalty_id AND s.sku = r.sku AND s.sold_at < r.sold_at
WHERE r.is_return
QUALIFY row_number() OVER (
    PARTITION BY r.transaction_id, r.line_no ORDER BY s.sold_at DESC, s.transaction_id DESC, s.line_no DESC) = 1
