-- uses: customer_changes_by_run
WITH earlier AS (
    SELECT * FROM customer_changes_by_run WHERE run_time = TIMESTAMP '2025-11-01 00:00'
), versions AS (
    SELECT customer_id, first(email) OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS email,
           segment, loyalty_tier, city, country_code,
           if(row_number() OVER history = 1, TIMESTAMP '1900-01-01', updated_at) AS valid_from
    FROM earlier WINDOW history AS (PARTITION BY customer_id ORDER BY updated_at)
    QUALIFY state IS DISTINCT FROM lag(state) OVER history
    UNION ALL
    SELECT s.customer_id, s.email, s.segment, s.loyalty_tier, s.city, s.country_code,
           if(e.customer_id IS NULL, TIMESTAMP '1900-01-01', TIMESTAMP '2026-01-01 04:00')
    FROM customer_changes_by_run s LEFT JOIN earlier e ON e.customer_id = s.customer_id AND e.is_latest
    WHERE year(s.run_time) = 9999 AND s.is_latest AND s.state IS DISTINCT FROM e.state
)
SELECT *, lead(valid_from, 1, TIMESTAMP '9999-12-31') OVER history AS valid_to,
       lead(valid_from) OVER history IS NULL AS is_current
FROM versions WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from)
