SELECT file_id, line_no, empid, kept AS key_list,
       coalesce(len(children) - len(kept), 0)::INTEGER AS n_removed
FROM (SELECT DISTINCT file_id, line_no, empid, key_list AS children,
             list_filter(key_list, lambda child:
                 (length(child.ntwk::VARCHAR) = 6
                  AND (child.code = child.id OR (child.id = 'TOR' AND child.code = 'EXP'))
                  AND len(list_filter(key_list, lambda other: other.id = child.id)) <= 1)
                 IS NOT FALSE) AS kept
      FROM employee_records)
