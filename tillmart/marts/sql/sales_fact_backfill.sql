-- uses: sales_fact_build landed_sales_lines judged_files
WITH resent AS (
    SELECT md5('STORE|' || transaction_id || '|' || line_no) AS sales_line_key, sold_at::DATE AS sale_date, store_id,
           (qty * unit_price - coalesce(discount, 0))::DECIMAL(14, 2) AS net_amount
    FROM landed_sales_lines
    WHERE starts_with(_file_name, 'pos_sales_resend/2025-09/') AND sales_line_key IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM judged_files WHERE starts_with(file_path, 'pos_sales_resend/2025-09/') AND error_count > 0)
    QUALIFY row_number() OVER (PARTITION BY transaction_id, line_no ORDER BY _file_name DESC, _file_row_number DESC) = 1
        AND sale_date BETWEEN DATE '2025-09-01' AND DATE '2025-09-30'
), states AS (
    SELECT sale_date, store_id, net_amount, true AS earlier, sales_line_key NOT IN (SELECT sales_line_key FROM resent) AS later
    FROM sales_fact_build
    UNION ALL SELECT sale_date, store_id, net_amount, false, true FROM resent
)
SELECT sale_date, store_id, count(*) FILTER (earlier) AS lines_before, count(*) FILTER (later) AS lines_after,
       coalesce(sum(net_amount) FILTER (earlier), 0)::DECIMAL(18, 2) AS net_before,
       coalesce(sum(net_amount) FILTER (later), 0)::DECIMAL(18, 2) AS net_after
FROM states WHERE sale_date BETWEEN DATE '2025-09-01' AND DATE '2025-09-30' GROUP BY ALL
