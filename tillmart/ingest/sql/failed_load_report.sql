-- uses: judged_files
SELECT feed, file_date, count(*) AS files, count(*) FILTER (error_count > 0) AS failed_files,
       sum(error_count)::BIGINT AS bad_records, sum(rows_parsed) FILTER (error_count > 0)::BIGINT AS rows_held_back
FROM judged_files WHERE is_raw_csv OR is_raw_json GROUP BY ALL HAVING failed_files > 0
