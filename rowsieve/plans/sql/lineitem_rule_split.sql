SELECT l_orderkey, l_linenumber, l_partkey,
       if(NOT (r1 AND r2 AND r3), 'invalid', 'unknown') AS status,
       concat_ws(',', if(NOT r1, '1', NULL), if(NOT r2, '2', NULL), if(NOT r3, '3', NULL))
           AS failed_rules
FROM (SELECT *, l_returnflag IS NOT NULL AS r1, l_shipdate >= TIMESTAMP '1998-01-01' AS r2,
             l_quantity <= 45 AND l_discount <= 0.08 AS r3
      FROM lineitem)
WHERE (r1 AND r2 AND r3) IS NOT TRUE
