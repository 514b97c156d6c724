-- uses: stage_pos_lines
WITH counted AS (
    SELECT store_id, sold_at::DATE AS sale_date, count(*) AS n FROM stage_pos_lines
    WHERE store_id IS NOT NULL AND sale_date BETWEEN DATE '2025-09-01' AND DATE '2025-12-31' GROUP BY ALL
), store_days AS (
    SELECT store_id, DATE '2025-09-01' + unnest(range(122))::INTEGER AS sale_date FROM (SELECT DISTINCT store_id FROM counted)
), compared AS (
    SELECT store_id, sale_date, coalesce(n, 0) AS lines, median(coalesce(n, 0)) OVER (
        PARTITION BY store_id ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline
    FROM store_days LEFT JOIN counted USING (store_id, sale_date)
)
SELECT *, CASE WHEN 3 * lines < baseline THEN 'LOW' WHEN lines > 3 * baseline THEN 'HIGH' ELSE 'NORMAL' END AS status
FROM compared WHERE sale_date >= DATE '2025-09-29'
