-- uses: raw_documents
SELECT f['customer_id'] AS customer_id, f['phone'] AS raw_phone,
       '+' || nullif(regexp_replace(f['phone'], '[^0-9]', '', 'g'), '') AS clean_phone
FROM raw_documents WHERE table_name = 'crm_customer_docs'
