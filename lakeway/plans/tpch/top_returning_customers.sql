SELECT c_custkey, c_name, sum(l_extendedprice::DECIMAL(19,2) * (1 - l_discount)) AS revenue,
       c_acctbal, n_name, c_address, c_phone, c_comment
FROM lake_lineitem
JOIN lake_orders ON o_orderkey = l_orderkey AND year(o_orderdate) = 1993 AND quarter(o_orderdate) = 4
JOIN lake_customer ON c_custkey = o_custkey
JOIN lake_nation ON n_nationkey = c_nationkey
WHERE l_returnflag = 'R'
GROUP BY ALL
ORDER BY revenue DESC NULLS FIRST, c_custkey
LIMIT 20
