WITH revenues AS (
    SELECT l_suppkey, sum(l_extendedprice::DECIMAL(19,2) * (1 - l_discount)) AS total_revenue
    FROM lake_lineitem
    WHERE year(l_shipdate) = 1996 AND quarter(l_shipdate) = 1
    GROUP BY l_suppkey
)
SELECT s_suppkey, s_name, s_address, s_phone, total_revenue
FROM revenues
JOIN lake_supplier ON s_suppkey = l_suppkey
WHERE total_revenue = (SELECT max(total_revenue) FROM revenues)
ORDER BY s_suppkey
