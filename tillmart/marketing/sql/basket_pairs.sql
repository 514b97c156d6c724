WITH contents AS (
    SELECT DISTINCT transaction_id, sku FROM pos_sales_lines
    WHERE qty > 0 AND sold_at >= (SELECT max(sold_at) FROM pos_sales_lines) - INTERVAL 14 DAY
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets,
       row_number() OVER (ORDER BY count(*) DESC, a.sku, b.sku)::INTEGER AS pair_rank
FROM contents a JOIN contents b ON a.transaction_id = b.transaction_id AND a.sku < b.sku
GROUP BY a.sku, b.sku QUALIFY pair_rank <= 10
