SELECT p_brand, p_type, p_size, count(DISTINCT ps_suppkey) AS supplier_cnt
FROM lake_partsupp
JOIN lake_part ON p_partkey = ps_partkey
ANTI JOIN lake_supplier ON s_suppkey = ps_suppkey AND s_comment LIKE '%Customer%Complaints%'
WHERE p_brand <> 'Brand#45' AND p_type NOT LIKE 'MEDIUM POLISHED%'
  AND p_size IN (49, 14, 23, 45, 19, 3, 36, 9)
GROUP BY ALL
ORDER BY supplier_cnt DESC, p_brand, p_type, p_size
