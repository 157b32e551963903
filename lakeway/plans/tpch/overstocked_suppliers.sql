WITH excess AS (
    SELECT ps_suppkey
    FROM lake_partsupp
    JOIN lake_part ON p_partkey = ps_partkey AND p_name LIKE 'forest%'
    JOIN lake_lineitem ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey AND year(l_shipdate) = 1994
    GROUP BY ps_partkey, ps_suppkey, ps_availqty
    HAVING ps_availqty > 0.5 * sum(l_quantity)
)
SELECT s_name, s_address
FROM lake_supplier
JOIN lake_nation ON n_nationkey = s_nationkey AND n_name = 'CANADA'
SEMI JOIN excess ON ps_suppkey = s_suppkey
ORDER BY s_name NULLS LAST, s_address NULLS LAST
