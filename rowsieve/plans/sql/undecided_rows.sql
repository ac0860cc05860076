SELECT file_id, line_no, empname, contractexpdate, empno, id, code,
       concat_ws(',', if(r2 IS NULL, '2', NULL), if(r3 IS NULL, '3', NULL),
                      if(r4 IS NULL, '4', NULL)) AS unknown_rules
FROM judged_contracts
WHERE status = 'unknown'
