-- Edit distance here counts bytes, so each pair's characters are first mapped to single bytes.
-- uses: stage_customer_changes
WITH accounts AS (
    SELECT customer_id, city, lower(first_name || ' ' || last_name) AS name, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM stage_customer_changes WHERE is_latest AND name IS NOT NULL AND length(digits) >= 7
    QUALIFY count(*) OVER (PARTITION BY digits) <= 50
), pairs AS (
    SELECT a, b, array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS letters,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM accounts a JOIN accounts b ON a.digits = b.digits AND a.customer_id < b.customer_id
)
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
       levenshtein(translate(a.name, letters, bytes), translate(b.name, letters, bytes))::INTEGER AS name_distance,
       coalesce(a.city = b.city, false) AS same_city, (if(same_city, 1, 0.8) - 0.15 * name_distance)::DOUBLE AS confidence
FROM pairs WHERE name_distance <= 2
