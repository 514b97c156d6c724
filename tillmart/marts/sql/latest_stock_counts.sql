-- uses: stage_inventory
SELECT * EXCLUDE (_loaded_at) FROM stage_inventory
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY store_id, sku)
