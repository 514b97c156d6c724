-- Each store's best sellers, without the sentiment that only the trained model can give.
-- uses: recent_store_lines product_dimension stage_reviews
SELECT store_id, s.sku,
       row_number() OVER (PARTITION BY store_id ORDER BY net_sales DESC NULLS LAST, s.sku)::INTEGER AS sales_rank,
       product_name, net_sales, (SELECT count(*) FROM stage_reviews r WHERE r.sku = s.sku) AS reviews
FROM (
    SELECT store_id, sku, sum(net_amount)::DECIMAL(18, 2) AS net_sales
    FROM recent_store_lines WHERE sku IS NOT NULL GROUP BY ALL
) s
LEFT JOIN product_dimension p ON p.sku = s.sku AND is_current
QUALIFY sales_rank <= 20
