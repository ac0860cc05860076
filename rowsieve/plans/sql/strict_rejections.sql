SELECT file_id, line_no, empname, contractexpdate, empno, id, code,
       list_where(['EmpName IS NULL', 'ContractExpDate Date invalid',
                   'EmpNo Length must be in between 6 and 8',
                   'Id length not 3 or id and code mismatched '],
                  [r1 IS NOT TRUE, r2 IS NOT TRUE, r3 IS NOT TRUE, r4 IS NOT TRUE]) AS errors
FROM judged_contracts
WHERE status <> 'valid'
