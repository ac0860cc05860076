-- Every contract row once for each of its text fields.
SELECT sent_at,
       unnest(['empname', 'contractexpdate', 'empno', 'id', 'code']) AS column_name,
       unnest([empname, contractexpdate, empno, id, code]) AS value
FROM contract_rows
