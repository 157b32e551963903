WITH offers AS (
    SELECT *, min(ps_supplycost) OVER (PARTITION BY p_partkey) AS least_cost
    FROM lake_partsupp
    JOIN lake_part ON p_partkey = ps_partkey AND p_size = 15 AND p_type LIKE '%BRASS'
    JOIN lake_supplier ON s_suppkey = ps_suppkey
    JOIN lake_nation ON n_nationkey = s_nationkey
    JOIN lake_region ON r_regionkey = n_regionkey AND r_name = 'EUROPE'
)
SELECT s_acctbal, s_name, n_name, p_partkey, p_mfgr, s_address, s_phone, s_comment
FROM offers
WHERE ps_supplycost = least_cost
ORDER BY s_acctbal DESC NULLS FIRST, n_name, s_name NULLS LAST, p_partkey, s_suppkey
LIMIT 100
