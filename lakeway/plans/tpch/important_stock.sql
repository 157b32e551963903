WITH stock AS (
    SELECT ps_partkey, sum(ps_supplycost::DECIMAL(19,2) * ps_availqty) AS value
    FROM lake_partsupp
    JOIN lake_supplier ON s_suppkey = ps_suppkey
    JOIN lake_nation ON n_nationkey = s_nationkey AND n_name = 'GERMANY'
    GROUP BY ALL
)
SELECT * FROM stock
WHERE value > 0.0001 * (SELECT sum(value) FROM stock)
ORDER BY value DESC, ps_partkey
