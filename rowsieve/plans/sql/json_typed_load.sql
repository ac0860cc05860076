WITH outcomes AS (
    SELECT file_id, line_no, if(bool_or(state = 'mistyped'), 'mistyped', 'loaded') AS found
    FROM json_field_states
    GROUP BY file_id, line_no
)
SELECT file_id, line_no, coalesce(found, 'unparsable') AS outcome,
       if(found = 'loaded', empid, NULL) AS empid,
       if(found = 'loaded', empname, NULL) AS empname,
       if(found = 'loaded', len(key_list), NULL)::INTEGER AS n_children
FROM json_documents
LEFT JOIN outcomes USING (file_id, line_no)
LEFT JOIN json_employees USING (file_id, line_no)
