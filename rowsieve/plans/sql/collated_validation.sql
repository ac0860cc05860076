SELECT file_id, line_no, empname, contractexpdate, empno, id, code,
       concat_ws(',', if(NOT r1, 'name', NULL), if(NOT r2, 'date', NULL),
                      if(NOT r3, 'number', NULL), if(NOT r4, 'unit', NULL)) AS row_error
FROM judged_contracts
WHERE status <> 'unknown'
