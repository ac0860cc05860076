SELECT DISTINCT file_id, line_no, rule_no,
       ['empname', 'contractexpdate', 'empno', 'id'][rule_no] AS column_name,
       [empname, contractexpdate, empno, id][rule_no] AS bad_value,
       if(rule_no = 4, code, NULL) AS compared_with
FROM contract_outcomes
WHERE NOT outcome
