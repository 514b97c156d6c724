SELECT *, rank() OVER (PARTITION BY sale_date ORDER BY net_sales DESC NULLS LAST)::INTEGER AS rank_in_day
FROM (
    SELECT sold_at::DATE AS sale_date, store_id, sum(qty * unit_price - discount)::DECIMAL(28, 4) AS net_sales,
           count(DISTINCT transaction_id) AS baskets
    FROM pos_sales_lines WHERE qty > 0 GROUP BY ALL
)
