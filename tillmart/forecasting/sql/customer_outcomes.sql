-- What the customers who had bought before December did in its first thirty days.
-- uses: sales_fact_build
SELECT customer_id, count(*) FILTER (held_out AND quantity > 0) = 0 AS churned,
       coalesce(sum(net_amount) FILTER (held_out), 0)::DECIMAL(18, 2) AS actual_net
FROM (SELECT *, sale_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-30' AS held_out FROM sales_fact_build)
WHERE customer_id <> '-1'
GROUP BY customer_id HAVING bool_or(quantity > 0 AND sale_date < DATE '2025-12-01')
