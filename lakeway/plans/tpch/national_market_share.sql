WITH market AS (
    SELECT year(o_orderdate)::INT AS o_year, seller.n_name = 'BRAZIL' AS own,
           l_extendedprice::DECIMAL(19,2) * (1 - l_discount) AS net
    FROM lake_lineitem
    JOIN lake_part ON p_partkey = l_partkey AND p_type = 'ECONOMY ANODIZED STEEL'
    JOIN lake_orders ON o_orderkey = l_orderkey AND year(o_orderdate) IN (1995, 1996)
    JOIN lake_customer ON c_custkey = o_custkey
    JOIN lake_nation buyer ON buyer.n_nationkey = c_nationkey
    JOIN lake_region ON r_regionkey = buyer.n_regionkey AND r_name = 'AMERICA'
    JOIN lake_supplier ON s_suppkey = l_suppkey
    JOIN lake_nation seller ON seller.n_nationkey = s_nationkey
)
SELECT o_year, coalesce(sum(net) FILTER (WHERE own), 0)::DOUBLE / nullif(sum(net), 0)::DOUBLE AS mkt_share
FROM market
GROUP BY ALL
ORDER BY ALL
