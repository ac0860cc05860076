SELECT DISTINCT file_id, line_no, child_no, empid, c.id, code,
       CASE WHEN c.id IS NULL THEN 'no_id'
            WHEN u.id IS NULL THEN 'unknown_unit'
            WHEN sent_at::DATE < opened_on OR sent_at::DATE > closed_on THEN 'not_open'
            WHEN code IS NULL OR (code <> c.id AND code IS DISTINCT FROM alt_code)
                 THEN 'code_not_allowed' END AS problem
FROM judged_children c LEFT JOIN unit_codes u ON u.id = c.id
WHERE problem IS NOT NULL
