-- Every contract row with the outcome of each rule and its verdict.
SELECT *,
       CASE WHEN regexp_full_match(contractexpdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND contractexpdate >= '0001' THEN TRY_CAST(contractexpdate AS DATE) END AS ends_on,
       empname IS NOT NULL AS r1,
       ends_on >= DATE '2025-07-01' AS r2,
       length(empno) BETWEEN 6 AND 8 AS r3,
       length(id) = 3 AND id = code AS r4,
       CASE r1 AND r2 AND r3 AND r4
            WHEN true THEN 'valid' WHEN false THEN 'invalid' ELSE 'unknown' END AS status,
       concat_ws(',', if(NOT r1, '1', NULL), if(NOT r2, '2', NULL),
                      if(NOT r3, '3', NULL), if(NOT r4, '4', NULL)) AS failed_rules
FROM contract_rows
