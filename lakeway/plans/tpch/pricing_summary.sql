WITH shipped AS (
    SELECT *, l_extendedprice::DECIMAL(19,2) * (1 - l_discount) AS net
    FROM lake_lineitem
    WHERE l_shipdate <= DATE '1998-09-02'
)
SELECT l_returnflag, l_linestatus,
       sum(l_quantity)::DECIMAL(38,2) AS sum_qty,
       sum(l_extendedprice)::DECIMAL(38,2) AS sum_base_price,
       sum(net)::DECIMAL(38,4) AS sum_disc_price,
       sum(net * (1 + l_tax))::DECIMAL(38,6) AS sum_charge,
       sum(l_quantity)::DOUBLE / count(l_quantity) AS avg_qty,
       sum(l_extendedprice)::DOUBLE / count(l_extendedprice) AS avg_price,
       sum(l_discount)::DOUBLE / count(l_discount) AS avg_disc,
       count(*) AS count_order
FROM shipped
GROUP BY ALL
ORDER BY l_returnflag NULLS LAST, l_linestatus NULLS LAST
