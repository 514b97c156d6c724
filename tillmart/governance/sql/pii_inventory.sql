-- uses: customer_dimension lapsed_high_value_audience
WITH tags(table_name, column_name, pii_kind) AS (
    VALUES ('customer_dimension', 'email', 'email'), ('customer_dimension', 'phone', 'phone'),
           ('customer_dimension', 'first_name', 'name'), ('customer_dimension', 'last_name', 'name'),
           ('customer_dimension', 'birth_date', 'birth_date'),
           ('lapsed_high_value_audience', 'email', 'email'), ('lapsed_high_value_audience', 'phone', 'phone')
), filled AS (
    UNPIVOT (
        SELECT 'customer_dimension' AS table_name, customer_id, email, phone, first_name, last_name,
               birth_date::VARCHAR AS birth_date
        FROM customer_dimension
        UNION ALL BY NAME
        SELECT 'lapsed_high_value_audience' AS table_name, customer_id, email, phone FROM lapsed_high_value_audience
    ) ON email, phone, first_name, last_name, birth_date INTO NAME column_name VALUE content
)
SELECT table_name, column_name, pii_kind, count(content) AS filled_rows, count(DISTINCT customer_id) AS customers
FROM tags LEFT JOIN filled USING (table_name, column_name) GROUP BY ALL
