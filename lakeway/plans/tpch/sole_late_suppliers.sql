WITH deliveries AS (
    SELECT l_orderkey, l_suppkey, count(*) FILTER (WHERE l_receiptdate > l_commitdate) AS late_lines
    FROM lake_lineitem
    WHERE l_suppkey IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, count(*) OVER same_order AS suppliers, count_if(late_lines > 0) OVER same_order AS late_suppliers
    FROM deliveries
    WINDOW same_order AS (PARTITION BY l_orderkey)
)
SELECT s_name, sum(late_lines)::BIGINT AS numwait
FROM compared
JOIN lake_orders ON o_orderkey = l_orderkey AND o_orderstatus = 'F'
JOIN lake_supplier ON s_suppkey = l_suppkey
JOIN lake_nation ON n_nationkey = s_nationkey AND n_name = 'SAUDI ARABIA'
WHERE late_lines > 0 AND suppliers > 1 AND late_suppliers = 1
GROUP BY ALL
ORDER BY numwait DESC, s_name NULLS LAST
LIMIT 100
