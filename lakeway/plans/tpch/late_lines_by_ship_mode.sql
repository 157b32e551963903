SELECT l_shipmode,
       count(*) FILTER (WHERE o_orderpriority IN ('1-URGENT', '2-HIGH')) AS high_line_count,
       count(*) FILTER (WHERE o_orderpriority NOT IN ('1-URGENT', '2-HIGH')) AS low_line_count
FROM lake_lineitem
JOIN lake_orders ON o_orderkey = l_orderkey
WHERE l_shipmode IN ('MAIL', 'SHIP') AND year(l_receiptdate) = 1994
  AND l_shipdate < l_commitdate AND l_commitdate < l_receiptdate
GROUP BY ALL
ORDER BY ALL
