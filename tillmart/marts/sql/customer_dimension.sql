-- uses: stage_customer_changes customer_identity_map
WITH opening AS (
    SELECT *, [coalesce(value, '') FOR value IN [segment, loyalty_tier, city, country_code]] AS state
    FROM stage_customer_changes
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY updated_at)
), members AS (
    SELECT o.customer_id, 'CRM' AS customer_source, l.loyalty_id, l.email, l.phone, l.first_name, l.last_name,
           l.birth_date, o.city, o.country_code, o.segment, o.loyalty_tier, l.marketing_consent,
           CASE WHEN row_number() OVER history > 1 THEN o.updated_at END AS starts, lead(o.updated_at) OVER history AS ends
    FROM opening o JOIN stage_customer_changes l ON l.customer_id = o.customer_id AND l.is_latest
    WINDOW history AS (PARTITION BY o.customer_id ORDER BY o.updated_at)
    UNION ALL BY NAME
    SELECT customer_id, customer_source, min(identifier_value) AS email, 'GUEST' AS segment, false AS marketing_consent
    FROM customer_identity_map WHERE customer_source = 'GUEST' GROUP BY ALL
    UNION ALL BY NAME
    SELECT '-1' AS customer_id, 'UNKNOWN' AS customer_source, 'UNKNOWN' AS segment, false AS marketing_consent
), dated AS (
    SELECT * EXCLUDE (starts, ends), coalesce(starts, TIMESTAMP '1900-01-01') AS valid_from,
           coalesce(ends, TIMESTAMP '9999-12-31') AS valid_to, ends IS NULL AS is_current
    FROM members
)
SELECT CASE WHEN customer_source = 'UNKNOWN' THEN '-1'
            ELSE md5(customer_id || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%g')) END AS customer_sk, *
FROM dated
