-- uses: landed_records
SELECT file_path, file_date, record_number, fields FROM landed_records WHERE is_raw_csv
