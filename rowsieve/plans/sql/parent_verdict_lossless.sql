WITH own_children AS (
    SELECT file_id, line_no, bool_or((r1 AND r2 AND r3) IS NULL) AS any_unknown,
           concat_ws(',', if(bool_or(NOT r1), '1', NULL), if(bool_or(NOT r2), '2', NULL),
                          if(bool_or(NOT r3), '3', NULL)) AS failed
    FROM judged_children
    GROUP BY file_id, line_no
)
SELECT file_id, line_no, empid,
       if(empid IS NULL, NULL, count(*) OVER (PARTITION BY empid) = 1) AS header_ok,
       coalesce(failed, '') AS failed_rules,
       CASE WHEN NOT header_ok OR failed_rules <> '' THEN 'invalid'
            WHEN header_ok IS NULL OR any_unknown THEN 'unknown'
            ELSE 'valid' END AS status
FROM employee_records LEFT JOIN own_children USING (file_id, line_no)
