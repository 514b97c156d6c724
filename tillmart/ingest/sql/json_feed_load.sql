-- uses: judged_records
SELECT feed, file_path AS _file_name, record_number AS _file_row_number, record AS v
FROM judged_records WHERE is_raw_json
QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY file_path)
