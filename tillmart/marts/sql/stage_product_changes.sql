SELECT * EXCLUDE (_file_name, _file_row_number) FROM erp_products WHERE sku IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sku, updated_at ORDER BY _loaded_at DESC, _file_name DESC, _file_row_number DESC) = 1
