-- uses: judged_records
WITH docs AS (
    SELECT file_path, record_number, CASE WHEN NOT is_bad THEN record END::JSON AS doc
    FROM judged_records WHERE feed = 'order_docs' AND file_path LIKE '%.json'
), listed AS (
    SELECT *, doc -> '$.items[*]' AS items FROM docs WHERE json_type(doc) = 'OBJECT'
), placed AS (
    SELECT *, unnest(CASE WHEN len(items) = 0 THEN [NULL] ELSE range(len(items)) END)::INTEGER AS line_index FROM listed
)
SELECT file_path, record_number, line_index,
       TRY_CAST(regexp_extract(doc ->> 'order_id', '^-?\d+$') AS BIGINT) AS order_id,
       doc ->> 'channel' AS channel, doc ->> 'coupon' AS coupon,
       TRY_CAST(regexp_extract(doc ->> '$.customer.id', '^-?\d+$') AS BIGINT) AS customer_id,
       doc ->> '$.customer.tier' AS tier, len(items)::INTEGER AS item_count,
       items[line_index + 1] ->> 'sku' AS sku,
       TRY_CAST(regexp_extract(items[line_index + 1] ->> 'qty', '^-?\d+$') AS INTEGER) AS qty,
       TRY_CAST(regexp_extract(items[line_index + 1] ->> 'price', '^-?\d+(\.\d+)?$') AS DECIMAL(10, 2)) AS price,
       (qty * price::DECIMAL(20, 2))::DECIMAL(20, 2) AS line_amount
FROM placed
