-- uses: csv_record_errors landed_files
SELECT * FROM csv_record_errors WHERE file_path IN (SELECT file_path FROM landed_files WHERE is_raw_csv)
