SELECT seller.n_name AS supp_nation, buyer.n_name AS cust_nation, year(l_shipdate)::INT AS l_year,
       sum(l_extendedprice::DECIMAL(19,2) * (1 - l_discount)) AS revenue
FROM lake_lineitem
JOIN lake_supplier ON s_suppkey = l_suppkey
JOIN lake_nation seller ON seller.n_nationkey = s_nationkey
JOIN lake_orders ON o_orderkey = l_orderkey
JOIN lake_customer ON c_custkey = o_custkey
JOIN lake_nation buyer ON buyer.n_nationkey = c_nationkey
WHERE year(l_shipdate) IN (1995, 1996)
  AND least(seller.n_name, buyer.n_name) = 'FRANCE' AND greatest(seller.n_name, buyer.n_name) = 'GERMANY'
GROUP BY ALL
ORDER BY ALL
