SELECT contractexpdate,
       row_number() OVER (PARTITION BY contractexpdate
                          ORDER BY empname NULLS FIRST, file_id, line_no) AS rnk,
       empname, file_id, line_no
FROM judged_contracts
WHERE status = 'invalid'
