-- uses: customer_dimension
SELECT 'FR_MARKETING' AS role_name, customer_id, email, phone, first_name, last_name, birth_date, loyalty_tier
FROM customer_dimension WHERE is_current
UNION ALL
SELECT 'FR_ANALYST', customer_id, regexp_replace(email, '^[^@]+', '*****'),
       regexp_replace(left(phone, -4), '(?s).', '*', 'g') || right(phone, 4),
       if(first_name IS NULL, NULL, '***'), if(last_name IS NULL, NULL, '***'), date_trunc('year', birth_date)::DATE,
       loyalty_tier
FROM customer_dimension WHERE is_current
