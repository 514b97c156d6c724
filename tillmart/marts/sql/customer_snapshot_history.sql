-- uses: customer_changes_by_run
SELECT customer_id, loyalty_id, email, city, country_code, segment, loyalty_tier, marketing_consent,
       updated_at AS valid_from,
       lead(updated_at, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
FROM (
    SELECT * FROM customer_changes_by_run WHERE hour(run_time) = 4 AND is_latest
    QUALIFY run_time = min(run_time) OVER (PARTITION BY customer_id, updated_at)
)
