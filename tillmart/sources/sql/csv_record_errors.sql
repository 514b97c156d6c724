-- The errors in landed CSV records. Layouts list only the columns that are not text.
-- uses: landed_records
WITH widths(layout, width) AS (
    VALUES ('pos_sales', 11), ('pos_control', 7), ('erp_products', 8), ('erp_stores', 8), ('erp_inventory', 4),
           ('brand_exposure', 2), ('erasure_requests', 1)
), typed(layout, place, column_name, kind) AS (
    VALUES ('pos_sales', 2, 'line_no', 'int'), ('pos_sales', 5, 'qty', 'quantity'),
           ('pos_sales', 6, 'unit_price', 'price'), ('pos_sales', 7, 'discount', 'price'),
           ('pos_sales', 9, 'sold_at', 'time'),
           ('pos_control', 1, 'business_date', 'date'), ('pos_control', 3, 'txn_count', 'int'),
           ('pos_control', 4, 'line_count', 'int'), ('pos_control', 5, 'gross_amount', 'amount'),
           ('pos_control', 6, 'discount_amount', 'amount'), ('pos_control', 7, 'net_amount', 'amount'),
           ('erp_products', 6, 'unit_cost', 'price'), ('erp_products', 7, 'list_price', 'price'),
           ('erp_products', 8, 'updated_at', 'time'),
           ('erp_stores', 6, 'opened_date', 'date'), ('erp_stores', 7, 'size_sqm', 'int'),
           ('erp_stores', 8, 'updated_at', 'time'),
           ('erp_inventory', 1, 'snapshot_date', 'date'), ('erp_inventory', 4, 'opening_qty', 'int')
), sized AS (
    SELECT *, len(fields) IS NOT DISTINCT FROM width AS fits
    FROM landed_records JOIN widths ON layout = replace(feed, 'pos_sales_resend', 'pos_sales')
    WHERE file_path LIKE '%.csv'
), cells AS (
    SELECT *, fields[place] AS raw_value, regexp_extract(fields[place], '^-?\d+(\.\d+)?$') AS number
    FROM sized JOIN typed USING (layout) WHERE fits
)
SELECT file_path, record_number, '*' AS column_name, 'FIELD_COUNT' AS error_kind, NULL::VARCHAR AS raw_value
FROM sized WHERE NOT fits
UNION ALL
SELECT file_path, record_number, column_name, 'BAD_VALUE', raw_value
FROM cells
WHERE raw_value IS NOT NULL AND CASE kind
    WHEN 'int' THEN TRY_CAST(regexp_extract(raw_value, '^-?\d+$') AS INTEGER) IS NULL
    WHEN 'quantity' THEN TRY_CAST(number AS DECIMAL(10, 2)) IS NULL
    WHEN 'price' THEN TRY_CAST(number AS DECIMAL(12, 2)) IS NULL
    WHEN 'amount' THEN TRY_CAST(number AS DECIMAL(14, 2)) IS NULL
    WHEN 'date' THEN TRY_CAST(regexp_extract(raw_value, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL
    ELSE TRY_CAST(regexp_extract(raw_value, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) IS NULL
END
