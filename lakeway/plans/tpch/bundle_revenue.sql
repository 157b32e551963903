WITH bundles (brand, first_box, second_box, third_box, fourth_box, least_quantity, most_quantity, largest_size) AS (
    VALUES ('Brand#12', 'SM CASE', 'SM BOX', 'SM PACK', 'SM PKG', 1, 11, 5),
           ('Brand#23', 'MED BAG', 'MED BOX', 'MED PKG', 'MED PACK', 10, 20, 10),
           ('Brand#34', 'LG CASE', 'LG BOX', 'LG PACK', 'LG PKG', 20, 30, 15)
)
SELECT sum(l_extendedprice::DECIMAL(19,2) * (1 - l_discount)) AS revenue
FROM bundles
JOIN lake_part
  ON p_brand = brand AND p_container IN (first_box, second_box, third_box, fourth_box)
 AND p_size BETWEEN 1 AND largest_size
JOIN lake_lineitem ON l_partkey = p_partkey AND l_quantity BETWEEN least_quantity AND most_quantity
WHERE l_shipmode IN ('AIR', 'AIR REG') AND l_shipinstruct = 'DELIVER IN PERSON'
