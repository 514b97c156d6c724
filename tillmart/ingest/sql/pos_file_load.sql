-- uses: landed_sales_lines judged_files
SELECT * FROM landed_sales_lines
WHERE _file_name IN (SELECT file_path FROM judged_files WHERE feed = 'pos_sales' AND error_count = 0)
