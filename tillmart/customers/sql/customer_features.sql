-- uses: sales_fact_build touchpoint_fact customer_dimension
WITH known AS (
    SELECT *, max(sale_date) OVER () AS as_of_date FROM sales_fact_build WHERE sale_date IS NOT NULL AND customer_id <> '-1'
)
SELECT k.customer_id, as_of_date, segment, loyalty_tier,
       count(DISTINCT transaction_id) FILTER (quantity > 0) AS baskets,
       count(DISTINCT transaction_id) FILTER (quantity > 0 AND sales_channel = 'ONLINE') AS online_baskets,
       (as_of_date - max(sale_date) FILTER (quantity > 0))::INTEGER AS recency_days,
       (as_of_date - min(sale_date) FILTER (quantity > 0))::INTEGER AS tenure_days,
       count(*) FILTER (is_return) AS return_lines, coalesce(sum(net_amount), 0)::DECIMAL(18, 2) AS net_sales,
       coalesce(sum(margin_amount), 0)::DECIMAL(18, 2) AS margin,
       coalesce(sum(net_amount) FILTER (sale_date > as_of_date - 30), 0)::DECIMAL(18, 2) AS net_last_30,
       (SELECT count(*) FROM touchpoint_fact t
        WHERE t.customer_id = k.customer_id AND touched_at::DATE BETWEEN as_of_date - 29 AND as_of_date) AS touches_last_30
FROM known k LEFT JOIN customer_dimension c ON c.customer_id = k.customer_id AND is_current
GROUP BY k.customer_id, as_of_date, segment, loyalty_tier
