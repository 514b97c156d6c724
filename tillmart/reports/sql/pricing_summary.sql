SELECT l_returnflag, l_linestatus, fsum(l_quantity) AS sum_qty, fsum(l_extendedprice) AS sum_base_price,
       fsum(l_extendedprice * (1 - l_discount)) AS sum_disc_price, count(*) AS count_order
FROM lineitem WHERE l_shipdate::DATE <= DATE '1998-09-02' GROUP BY ALL
