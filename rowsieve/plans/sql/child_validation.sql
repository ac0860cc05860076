SELECT file_id, line_no, child_no, empid, code, id, ntwk, key_count,
       CASE r1 AND r2 AND r3
            WHEN true THEN 'valid' WHEN false THEN 'invalid' ELSE 'unknown' END AS status,
       concat_ws(',', if(NOT r1, '1', NULL), if(NOT r2, '2', NULL), if(NOT r3, '3', NULL))
           AS failed_rules
FROM judged_children
