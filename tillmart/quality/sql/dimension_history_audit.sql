-- uses: customer_dimension product_dimension
WITH histories AS (
    SELECT *, row_number() OVER history AS nth, lead(valid_from) OVER history AS next_start
    FROM (
        SELECT 'customer' AS dimension, customer_id AS natural_key, valid_from, valid_to, is_current FROM customer_dimension
        UNION ALL SELECT 'product', sku, valid_from, valid_to, is_current FROM product_dimension
    )
    WINDOW history AS (PARTITION BY dimension, natural_key ORDER BY valid_from, valid_to)
), counted AS (
    SELECT dimension, natural_key, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
           sum((SELECT count(*) FROM histories b
                WHERE b.dimension = a.dimension AND b.natural_key = a.natural_key AND b.nth > a.nth
                  AND a.valid_from < b.valid_to AND b.valid_from < a.valid_to))::BIGINT AS overlapping_pairs,
           count(*) FILTER (valid_to < next_start) AS gaps, CASE WHEN count(*) > 1 THEN max(valid_from) END AS last_changed_at
    FROM histories a GROUP BY dimension, natural_key
)
SELECT *, current_rows = 1 AND overlapping_pairs = 0 AND gaps = 0 AS is_sound FROM counted
