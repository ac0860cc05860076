WITH newest AS (
    SELECT * FROM (
        SELECT 'flat' AS side, empno, empname, contractexpdate, sent_at, file_id, line_no
        FROM contract_rows
        UNION ALL
        SELECT 'nested', empno::VARCHAR, empname, contractexpdate, sent_at, file_id, line_no
        FROM employee_records)
    WHERE empno IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY side, empno
                               ORDER BY sent_at DESC NULLS LAST, file_id DESC, line_no DESC) = 1
), compared AS (
    SELECT empno,
           CASE WHEN n.side IS NULL THEN 'only_flat' WHEN f.side IS NULL THEN 'only_nested'
                ELSE 'differs' END AS finding,
           if(finding = 'differs', f.empname IS DISTINCT FROM n.empname, NULL) AS name_differs,
           if(finding = 'differs', f.contractexpdate IS DISTINCT FROM n.contractexpdate, NULL)
               AS date_differs
    FROM (FROM newest WHERE side = 'flat') f
    FULL JOIN (FROM newest WHERE side = 'nested') n USING (empno)
)
SELECT * FROM compared WHERE finding <> 'differs' OR name_differs OR date_differs
