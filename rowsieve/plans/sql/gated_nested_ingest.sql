WITH failing AS (
    SELECT file_id FROM json_field_states WHERE state = 'mistyped'
    UNION
    SELECT file_id FROM json_documents
    WHERE doc IS NULL
       OR NOT list_has_all(['Code', 'ContractExpDate', 'EmpID', 'EmpName', 'EmpNo', 'key'],
                           json_keys(doc))
       OR NOT list_has_all(['Code', 'Id', 'Ntwk'], flatten(json_keys(doc, '$.key[*]')))
), admitted AS (
    SELECT * FROM json_employees ANTI JOIN failing USING (file_id)
), outcomes AS (
    SELECT file_id, line_no, if(empid IS NULL, NULL, count(*) OVER (PARTITION BY empid) = 1) AS ok
    FROM admitted
    UNION ALL
    SELECT file_id, line_no,
           length(child.ntwk::VARCHAR) = 6
           AND (child.code = child.id OR (child.id = 'TOR' AND child.code = 'EXP'))
           AND if(empid IS NULL OR child.id IS NULL, NULL,
                  count(*) OVER (PARTITION BY empid, child.id) = 1)
    FROM (SELECT *, unnest(key_list) AS child FROM admitted)
), verdicts AS (
    SELECT file_id,
           CASE WHEN bool_or(NOT ok) THEN 'invalid' WHEN bool_or(ok IS NULL) THEN 'unknown'
                ELSE 'valid' END AS status
    FROM outcomes
    GROUP BY file_id, line_no
)
SELECT file_id, file_id NOT IN (FROM failing) AS passed,
       count(*) FILTER (status = 'valid') AS n_valid,
       count(*) FILTER (status = 'invalid') AS n_invalid,
       count(*) FILTER (status = 'unknown') AS n_unknown
FROM (SELECT DISTINCT file_id FROM employee_json_lines) LEFT JOIN verdicts USING (file_id)
GROUP BY file_id
