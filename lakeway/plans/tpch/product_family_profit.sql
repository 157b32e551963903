SELECT n_name AS nation, year(o_orderdate)::INT AS o_year,
       sum(l_extendedprice::DECIMAL(19,2) * (1 - l_discount) - ps_supplycost::DECIMAL(19,2) * l_quantity)
           AS sum_profit
FROM lake_lineitem
JOIN lake_part ON p_partkey = l_partkey AND contains(p_name, 'green')
JOIN lake_partsupp ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey
JOIN lake_supplier ON s_suppkey = l_suppkey
JOIN lake_nation ON n_nationkey = s_nationkey
JOIN lake_orders ON o_orderkey = l_orderkey
GROUP BY ALL
ORDER BY nation, o_year DESC NULLS FIRST
