SELECT file_id,
       ['EmpName is Null', 'Invalid ContractExpDate', 'EmpNo length must between 6 and 8',
        'ID length should be 3. ID and Code always same'][rule_no] AS constraint_name,
       count(*) AS n_rows, count(*) FILTER (outcome) AS n_passed, n_passed / n_rows AS compliance
FROM contract_outcomes
GROUP BY file_id, rule_no
