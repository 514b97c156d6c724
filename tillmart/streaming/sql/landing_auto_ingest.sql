-- uses: judged_files
SELECT feed, file_path, CASE WHEN error_count = 0 THEN 'LOADED' ELSE 'LOAD_FAILED' END AS status, rows_parsed,
       CASE WHEN error_count = 0 THEN rows_parsed ELSE 0 END AS rows_loaded, error_count, first_error_row
FROM judged_files WHERE is_raw_csv OR is_raw_json
