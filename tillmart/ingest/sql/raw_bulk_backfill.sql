-- uses: judged_files
SELECT feed, file_date, count(*) AS files_taken, sum(size_bytes)::BIGINT AS bytes_taken,
       count(*) FILTER (error_count = 0) AS files_loaded,
       coalesce(sum(rows_parsed) FILTER (error_count = 0), 0)::BIGINT AS rows_loaded
FROM (
    SELECT * FROM judged_files
    WHERE (is_raw_csv OR is_raw_json) AND regexp_matches(file_path, '/dt=2026-01-0[123]/')
    QUALIFY sum(size_bytes) OVER (PARTITION BY feed ORDER BY file_path) - size_bytes <= 1000000000
)
GROUP BY feed, file_date
