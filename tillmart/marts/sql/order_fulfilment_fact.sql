WITH exports AS (
    SELECT *, upper(order_status) AS status,
           TRY_CAST(regexp_extract(_file_name, '(^|/)dt=(\d{4}-\d\d-\d\d)/', 2) AS DATE) AS file_date
    FROM ecom_order_lines WHERE order_id IS NOT NULL
), milestones AS (
    SELECT order_id, min(ordered_at)::DATE AS placed_date,
           min(file_date) FILTER (status = 'SHIPPED') AS shipped_date,
           min(file_date) FILTER (status = 'DELIVERED') AS delivered_date,
           min(file_date) FILTER (status = 'RETURNED') AS returned_date,
           min(file_date) FILTER (status = 'CANCELLED') AS cancelled_date,
           last(status ORDER BY _loaded_at, _file_name, _file_row_number) FILTER (status IS NOT NULL) AS current_status,
           count(DISTINCT order_line) AS order_lines
    FROM exports GROUP BY order_id
)
SELECT *, (shipped_date - placed_date)::INTEGER AS days_to_ship, (delivered_date - placed_date)::INTEGER AS days_to_deliver
FROM milestones
