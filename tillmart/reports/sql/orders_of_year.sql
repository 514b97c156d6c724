SELECT o_orderkey, o_custkey, o_totalprice, o_orderdate FROM orders WHERE year(o_orderdate) = 1996
