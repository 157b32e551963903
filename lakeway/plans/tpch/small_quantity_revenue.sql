WITH lines AS (
    SELECT l_extendedprice,
           l_quantity * count(l_quantity) OVER same_part < 0.2 * sum(l_quantity) OVER same_part AS is_small
    FROM lake_lineitem
    SEMI JOIN lake_part ON p_partkey = l_partkey AND p_brand = 'Brand#23' AND p_container = 'MED BOX'
    WINDOW same_part AS (PARTITION BY l_partkey)
)
SELECT sum(l_extendedprice)::DOUBLE / 7 AS avg_yearly FROM lines WHERE is_small
