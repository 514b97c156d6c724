WITH seen AS (
    SELECT store_id, store_name, city, s.region, size_sqm, opened_date, run_time AS valid_from
    FROM erp_stores s
    JOIN (SELECT TIMESTAMP '2025-10-01 04:00' + to_months(range::INTEGER) AS run_time FROM range(4))
      ON epoch_us(_loaded_at) < epoch_us(run_time)
    WHERE store_id <> 'ONLINE'
    QUALIFY row_number() OVER (
        PARTITION BY run_time, store_id
        ORDER BY updated_at DESC NULLS LAST, _loaded_at DESC, _file_name DESC, _file_row_number DESC) = 1
), changed AS (
    SELECT * FROM seen
    QUALIFY (store_name, city, region, size_sqm) IS DISTINCT FROM
            lag((store_name, city, region, size_sqm)) OVER (PARTITION BY store_id ORDER BY valid_from)
)
SELECT *, lead(valid_from, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY store_id ORDER BY valid_from) AS valid_to
FROM changed
