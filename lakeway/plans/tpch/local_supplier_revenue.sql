SELECT n_name, sum(l_extendedprice::DECIMAL(19,2) * (1 - l_discount)) AS revenue
FROM lake_lineitem
JOIN lake_orders ON o_orderkey = l_orderkey AND year(o_orderdate) = 1994
JOIN lake_customer ON c_custkey = o_custkey
JOIN lake_supplier ON s_suppkey = l_suppkey AND s_nationkey = c_nationkey
JOIN lake_nation ON n_nationkey = s_nationkey
JOIN lake_region ON r_regionkey = n_regionkey AND r_name = 'ASIA'
GROUP BY ALL
ORDER BY revenue DESC NULLS FIRST, n_name
