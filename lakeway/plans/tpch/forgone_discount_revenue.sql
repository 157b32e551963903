SELECT sum(l_extendedprice::DECIMAL(19,2) * l_discount) AS revenue
FROM lake_lineitem
WHERE year(l_shipdate) = 1994 AND l_discount BETWEEN 0.05 AND 0.07 AND l_quantity < 24
