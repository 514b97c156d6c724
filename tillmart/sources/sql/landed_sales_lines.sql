-- Landed sales records read leniently: whatever is missing or malformed is null.
-- uses: landed_records
SELECT intact[1] AS transaction_id,
       TRY_CAST(regexp_extract(intact[2], '^-?\d+$') AS INTEGER) AS line_no,
       intact[3] AS store_id, intact[4] AS sku,
       TRY_CAST(regexp_extract(intact[5], '^-?\d+(\.\d+)?$') AS DECIMAL(10, 2)) AS qty,
       TRY_CAST(regexp_extract(intact[6], '^-?\d+(\.\d+)?$') AS DECIMAL(12, 2)) AS unit_price,
       TRY_CAST(regexp_extract(intact[7], '^-?\d+(\.\d+)?$') AS DECIMAL(12, 2)) AS discount,
       intact[8] AS loyalty_id, TRY_CAST(intact[9] AS TIMESTAMP) AS sold_at,
       intact[10] AS promo_code, intact[11] AS tender_type,
       file_date, file_path AS _file_name, record_number AS _file_row_number
FROM landed_records
WHERE feed IN ('pos_sales', 'pos_sales_resend') AND file_path LIKE '%.csv'
