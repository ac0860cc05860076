WITH judged AS (
    SELECT l_orderkey, l_quantity <= 45 AS r1,
           l_linestatus = 'O' OR (l_returnflag = 'R' AND l_linestatus = 'F') AS r2,
           if(l_linenumber IS NULL, NULL, count(*) OVER (PARTITION BY l_orderkey, l_linenumber) = 1)
               AS r3
    FROM lineitem
)
SELECT o_orderkey, count(l_orderkey) AS n_lines,
       count(*) FILTER (NOT (r1 AND r2 AND r3)) AS n_invalid,
       concat_ws(',', if(bool_or(NOT r1), '1', NULL), if(bool_or(NOT r2), '2', NULL),
                      if(bool_or(NOT r3), '3', NULL)) AS failed_rules,
       CASE WHEN n_invalid > 0 THEN 'invalid'
            WHEN count(*) FILTER (r1 AND r2 AND r3) = n_lines THEN 'valid'
            ELSE 'unknown' END AS status
FROM orders LEFT JOIN judged ON l_orderkey = o_orderkey
GROUP BY o_orderkey
