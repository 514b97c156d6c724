-- uses: recent_store_lines
SELECT store_id, sale_date, sum(net_amount)::DECIMAL(18, 2) AS net_sales, sum(margin_amount)::DECIMAL(18, 2) AS margin,
       count(DISTINCT transaction_id) AS baskets
FROM recent_store_lines GROUP BY ALL
