WITH outcomes AS (
    SELECT file_id, line_no,
           length(child.ntwk::VARCHAR) = 6 AS r1,
           child.code = child.id OR (child.id = 'TOR' AND child.code = 'EXP') AS r2,
           if(child.id IS NULL, NULL, count(*) OVER (PARTITION BY file_id, line_no, child.id) = 1) AS r3
    FROM (SELECT file_id, line_no, unnest(key_list) AS child FROM json_employees)
), own_children AS (
    SELECT file_id, line_no, bool_or((r1 AND r2 AND r3) IS NULL) AS any_unknown,
           concat_ws(',', if(bool_or(NOT r1), '1', NULL), if(bool_or(NOT r2), '2', NULL),
                          if(bool_or(NOT r3), '3', NULL)) AS failed
    FROM outcomes
    GROUP BY file_id, line_no
)
SELECT file_id, line_no, empid,
       CASE WHEN doc IS NULL THEN 'unparsable' WHEN failed <> '' THEN 'invalid'
            WHEN any_unknown THEN 'unknown' ELSE 'valid' END AS status,
       coalesce(failed, '') AS failed_rules
FROM json_documents
LEFT JOIN json_employees USING (file_id, line_no)
LEFT JOIN own_children USING (file_id, line_no)
