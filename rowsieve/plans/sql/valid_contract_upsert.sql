SELECT empno, empname, contractexpdate, id, code, sent_at, file_id, line_no
FROM judged_contracts
WHERE status = 'valid'
QUALIFY row_number() OVER (PARTITION BY empno
                           ORDER BY sent_at DESC NULLS LAST, file_id DESC, line_no DESC) = 1
