-- uses: customer_dimension
SELECT customer_id, city, country_code, segment, loyalty_tier, valid_from, valid_to, is_current
FROM customer_dimension
WHERE customer_id = (
    SELECT customer_id FROM customer_dimension WHERE customer_source = 'CRM'
    GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1)
