-- uses: sales_fact_build
SELECT row_number() OVER (ORDER BY net_amount DESC, sales_line_key)::INTEGER AS line_rank, sales_line_key, sales_channel,
       transaction_id, line_no, net_amount, cost_amount,
       (((net_amount - cost_amount) * 10000000)::BIGINT // nullif((net_amount * 100)::BIGINT, 0) * 0.00001)::DECIMAL(18, 4)
           AS margin_pct
FROM sales_fact_build WHERE sale_date >= DATE '2025-01-01' AND net_amount IS NOT NULL QUALIFY line_rank <= 100
