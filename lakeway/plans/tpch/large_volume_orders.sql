SELECT c_name, c_custkey, o_orderkey, o_orderdate, o_totalprice, sum(l_quantity) AS sum_qty
FROM lake_lineitem
JOIN lake_orders ON o_orderkey = l_orderkey
JOIN lake_customer ON c_custkey = o_custkey
GROUP BY ALL
HAVING sum_qty > 300
ORDER BY o_totalprice DESC NULLS FIRST, o_orderdate NULLS LAST, o_orderkey
LIMIT 100
