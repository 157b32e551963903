WITH solvent AS (
    SELECT c_custkey, left(c_phone, 2) AS cntrycode, c_acctbal
    FROM lake_customer
    WHERE left(c_phone, 2) IN ('13', '31', '23', '29', '30', '18', '17') AND c_acctbal > 0
)
SELECT cntrycode, count(*) AS numcust, sum(c_acctbal)::DECIMAL(38,2) AS totacctbal
FROM solvent
ANTI JOIN lake_orders ON o_custkey = c_custkey
WHERE c_acctbal * (SELECT count(*) FROM solvent) > (SELECT sum(c_acctbal) FROM solvent)
GROUP BY ALL
ORDER BY ALL
