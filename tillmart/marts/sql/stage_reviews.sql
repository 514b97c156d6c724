-- uses: raw_documents
SELECT f['review_id'] AS review_id, f['sku'] AS sku, f['customer_id'] AS customer_id,
       TRY_CAST(regexp_extract(f['rating'], '^-?\d+$') AS INTEGER) AS rating,
       f['review_text'] AS review_text, f['topic'] AS topic,
       TRY_CAST(regexp_extract(f['created_at'], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') AS TIMESTAMP) AS created_at, _loaded_at
FROM raw_documents WHERE table_name = 'review_docs' AND review_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY _loaded_at DESC, _file_name DESC, _file_row_number DESC) = 1
