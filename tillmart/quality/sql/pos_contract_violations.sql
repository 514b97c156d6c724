WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id, line_no ORDER BY _loaded_at, _file_name, _file_row_number) AS nth
    FROM (SELECT DISTINCT * FROM pos_sales_lines)
), findings AS (
    SELECT _file_name, _file_row_number, _loaded_at, unnest([
        ('transaction_id', 'required', transaction_id IS NULL), ('line_no', 'required', line_no IS NULL),
        ('store_id', 'required', store_id IS NULL), ('sku', 'required', sku IS NULL), ('qty', 'required', qty IS NULL),
        ('unit_price', 'required', unit_price IS NULL), ('discount', 'required', discount IS NULL),
        ('sold_at', 'required', sold_at IS NULL), ('tender_type', 'required', tender_type IS NULL),
        ('transaction_id', 'pattern', NOT regexp_full_match(transaction_id, '(T|R)-S\d{3,}-\d{8}-\d{5}')),
        ('line_no', 'min', line_no < 1), ('unit_price', 'min', unit_price < 0),
        ('store_id', 'references', store_id NOT IN (SELECT store_id FROM erp_stores WHERE store_id IS NOT NULL)),
        ('sku', 'references', sku NOT IN (SELECT sku FROM erp_products WHERE sku IS NOT NULL)),
        ('promo_code', 'allowed', promo_code NOT IN ('PROMO10', 'WEEKEND15', 'LOYAL20', 'FLASH25')),
        ('tender_type', 'allowed', tender_type NOT IN ('CASH', 'CARD', 'MPESA', 'WALLET')),
        ('transaction_id', 'unique', nth > 1 AND transaction_id IS NOT NULL AND line_no IS NOT NULL)
    ]) AS finding
    FROM numbered
)
SELECT _file_name, _file_row_number, _loaded_at, finding[1] AS column_name, finding[2] AS rule FROM findings WHERE finding[3]
