-- Every landed record with whether it is bad.
-- uses: landed_records csv_record_errors
SELECT *, CASE WHEN file_path LIKE '%.json' THEN NOT json_valid(record) ELSE EXISTS (
    SELECT 1 FROM csv_record_errors e WHERE e.file_path = r.file_path AND e.record_number = r.record_number
) END AS is_bad
FROM landed_records r
