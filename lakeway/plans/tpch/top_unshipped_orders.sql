SELECT l_orderkey, sum(l_extendedprice::DECIMAL(19,2) * (1 - l_discount)) AS revenue,
       o_orderdate, o_shippriority
FROM lake_lineitem
JOIN lake_orders ON o_orderkey = l_orderkey AND o_orderdate < DATE '1995-03-15'
SEMI JOIN lake_customer ON c_custkey = o_custkey AND c_mktsegment = 'BUILDING'
WHERE l_shipdate > DATE '1995-03-15'
GROUP BY ALL
ORDER BY revenue DESC NULLS FIRST, o_orderdate, l_orderkey
LIMIT 10
