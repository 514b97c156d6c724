-- uses: stage_inventory stage_pos_lines store_dimension product_dimension
SELECT md5(snapshot_date || '|' || store_id || '|' || i.sku) AS inventory_key,
       strftime(snapshot_date, '%Y%m%d')::BIGINT AS date_key, snapshot_date, store_sk, store_id, s.region AS store_region,
       coalesce(product_sk, '-1') AS product_sk, i.sku, opening_qty::DECIMAL(12, 2) AS opening_qty,
       coalesce(sold, 0)::DECIMAL(12, 2) AS units_sold, (opening_qty - coalesce(sold, 0))::DECIMAL(12, 2) AS closing_qty
FROM stage_inventory i
LEFT JOIN (
    SELECT sold_at::DATE AS snapshot_date, store_id, sku, sum(quantity) AS sold FROM stage_pos_lines GROUP BY ALL
) USING (snapshot_date, store_id, sku)
LEFT JOIN store_dimension s USING (store_id)
LEFT JOIN product_dimension p ON p.sku = i.sku AND valid_from <= snapshot_date AND snapshot_date < valid_to
