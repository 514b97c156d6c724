-- Every landed file with its numbers of records and of bad records.
-- uses: landed_files judged_records
SELECT f.* EXCLUDE (content), strlen(content) AS size_bytes,
       coalesce(records, 0) AS rows_parsed, coalesce(bad, 0) AS error_count, first_error_row
FROM landed_files f
LEFT JOIN (
    SELECT file_path, count(*) AS records, count(*) FILTER (is_bad) AS bad,
           min(record_number) FILTER (is_bad) AS first_error_row
    FROM judged_records GROUP BY file_path
) USING (file_path)
