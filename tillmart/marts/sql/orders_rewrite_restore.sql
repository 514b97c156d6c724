WITH width AS (SELECT count(*)::INTEGER AS columns FROM (DESCRIBE orders))
SELECT unnest(['original', 'restored']) AS version, count(*) AS row_count, (FROM width) AS column_count,
       sum(o_totalprice) AS total_price, NULL::DOUBLE AS total_margin
FROM orders
UNION ALL
SELECT 'updated', count(*), (FROM width), sum(0::DOUBLE), NULL FROM orders
UNION ALL
SELECT 'dev_copy', count(*), (FROM width) + 1, sum(o_totalprice), sum(0.23::DOUBLE * o_totalprice)
FROM orders WHERE o_orderstatus IS DISTINCT FROM 'F'
