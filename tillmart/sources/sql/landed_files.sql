-- Every landed file with its feed and the date in its path.
SELECT file_path, content, split_part(file_path, '/', 1) AS feed,
       TRY_CAST(regexp_extract(file_path, '(^|/)dt=(\d{4}-\d\d-\d\d)/', 2) AS DATE) AS file_date,
       regexp_full_match(file_path, '(pos_sales|pos_control|erp_products|erp_stores|erp_inventory)/.*\.csv') AS is_raw_csv,
       regexp_full_match(file_path, '(crm_customers|ads|web_events|reviews)/.*\.json') AS is_raw_json
FROM landing_files
