-- uses: stage_pos_lines customer_identity_map stage_customer_changes
SELECT md5(transaction_id || '|' || line_no) AS sale_line_hk, md5(customer_id) AS customer_hk, md5(sku) AS product_hk,
       transaction_id, line_no, customer_id, segment, loyalty_tier,
       md5(concat(segment, '|', loyalty_tier, '|', city, '|', country_code)) AS hash_diff, updated_at AS load_dts
FROM stage_pos_lines l
JOIN customer_identity_map ON identifier_type = 'LOYALTY_ID' AND identifier_value = l.loyalty_id
JOIN stage_customer_changes USING (customer_id)
WHERE is_latest
