WITH ordinary AS (
    SELECT o_custkey FROM lake_orders WHERE o_comment NOT LIKE '%special%requests%'
), counted AS (
    SELECT (SELECT count(*) FROM ordinary WHERE o_custkey = c_custkey) AS c_count FROM lake_customer
)
SELECT c_count, count(*) AS custdist
FROM counted
GROUP BY ALL
ORDER BY custdist DESC, c_count DESC
