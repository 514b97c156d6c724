-- uses: judged_files
WITH trials AS (
    SELECT *, unnest(['CONTINUE', 'SKIP_FILE', 'SKIP_FILE_10_PCT', 'ABORT_STATEMENT']) AS policy
    FROM judged_files WHERE is_raw_csv AND feed = 'pos_sales'
), loaded AS (
    SELECT policy, file_path, rows_parsed, error_count, (rows_parsed - error_count) * CASE policy
        WHEN 'CONTINUE' THEN true
        WHEN 'SKIP_FILE' THEN error_count = 0
        WHEN 'SKIP_FILE_10_PCT' THEN error_count * 10 <= rows_parsed
        ELSE max(error_count) OVER () = 0
    END::BIGINT AS rows_loaded
    FROM trials
)
SELECT *, CASE WHEN rows_loaded = rows_parsed THEN 'LOADED' WHEN rows_loaded = 0 THEN 'LOAD_FAILED'
               ELSE 'PARTIALLY_LOADED' END AS status
FROM loaded
