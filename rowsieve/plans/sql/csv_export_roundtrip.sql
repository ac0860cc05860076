SELECT status AS folder, nullif(empname, '') AS empname,
       nullif(contractexpdate, '') AS contractexpdate, nullif(empno, '') AS empno,
       nullif(id, '') AS id, nullif(code, '') AS code, nullif(failed_rules, '') AS failed_rules
FROM judged_contracts
WHERE status <> 'unknown'
