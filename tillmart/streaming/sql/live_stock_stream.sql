-- uses: stage_inventory pos_stream_merge
SELECT i.store_id, i.sku, snapshot_date AS stock_date, opening_qty,
       coalesce(sum(qty), 0)::DECIMAL(18, 2) AS units_sold_since_open,
       (opening_qty - coalesce(sum(qty), 0))::DECIMAL(18, 2) AS on_hand, max(sold_at) AS last_sale_at
FROM (SELECT * FROM stage_inventory QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY store_id, sku)) i
LEFT JOIN pos_stream_merge s ON s.store_id = i.store_id AND s.sku = i.sku AND sold_at >= snapshot_date
GROUP BY i.store_id, i.sku, snapshot_date, opening_qty
