WITH sales AS (
    SELECT p_type LIKE 'PROMO%' AS promoted, l_extendedprice::DECIMAL(19,2) * (1 - l_discount) AS net
    FROM lake_lineitem
    JOIN lake_part ON p_partkey = l_partkey
    WHERE year(l_shipdate) = 1995 AND month(l_shipdate) = 9
)
SELECT 100 * coalesce(sum(net) FILTER (WHERE promoted), 0)::DOUBLE / nullif(sum(net), 0)::DOUBLE AS promo_revenue
FROM sales
