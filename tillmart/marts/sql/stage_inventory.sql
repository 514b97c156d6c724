SELECT * EXCLUDE (_file_name, _file_row_number)
FROM erp_inventory WHERE snapshot_date IS NOT NULL AND store_id IS NOT NULL AND sku IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, store_id, sku ORDER BY _loaded_at DESC, _file_name DESC, _file_row_number DESC) = 1
