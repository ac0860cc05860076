SELECT file_id, line_no, empname, contractexpdate, empno, id, code, status, failed_rules
FROM distinct_contracts
