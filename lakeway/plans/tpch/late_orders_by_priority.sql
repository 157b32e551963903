SELECT o_orderpriority, count(*) AS order_count
FROM lake_orders
SEMI JOIN lake_lineitem ON l_orderkey = o_orderkey AND l_commitdate < l_receiptdate
WHERE year(o_orderdate) = 1993 AND quarter(o_orderdate) = 3
GROUP BY ALL
ORDER BY o_orderpriority NULLS LAST
