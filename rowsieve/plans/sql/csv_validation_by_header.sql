WITH headers AS (
    SELECT file_id,
           list_transform(fields, lambda name: translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                         'abcdefghijklmnopqrstuvwxyz')) AS names
    FROM split_csv_lines
    WHERE is_header
), judged AS (
    SELECT file_id, line_no,
           fields[list_position(names, 'empname')] AS empname,
           fields[list_position(names, 'contractexpdate')] AS contractexpdate,
           fields[list_position(names, 'empno')] AS empno,
           fields[list_position(names, 'id')] AS id,
           fields[list_position(names, 'code')] AS code,
           empname IS NOT NULL AS r1,
           CASE WHEN regexp_full_match(contractexpdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND contractexpdate >= '0001'
                THEN TRY_CAST(contractexpdate AS DATE) >= DATE '2025-07-01' END AS r2,
           length(empno) BETWEEN 6 AND 8 AS r3,
           length(id) = 3 AND id = code AS r4
    FROM split_csv_lines JOIN headers USING (file_id)
    WHERE NOT is_header
)
SELECT file_id, line_no, empname, contractexpdate, empno, id, code,
       CASE r1 AND r2 AND r3 AND r4
            WHEN true THEN 'valid' WHEN false THEN 'invalid' ELSE 'unknown' END AS status,
       concat_ws(',', if(NOT r1, '1', NULL), if(NOT r2, '2', NULL),
                      if(NOT r3, '3', NULL), if(NOT r4, '4', NULL)) AS failed_rules
FROM judged
