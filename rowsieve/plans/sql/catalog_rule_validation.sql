SELECT file_id, line_no, if(bool_or(NOT outcome), 'invalid', 'unknown') AS status,
       count(*) FILTER (NOT outcome)::INTEGER AS n_errors,
       coalesce(string_agg(coalesce(error_message, '!(' || rule_sql || ')'), ',' ORDER BY rule_id)
                    FILTER (NOT outcome), '') AS error
FROM catalog_outcomes
WHERE rule_set = 'hygiene' AND outcome IS NOT TRUE
GROUP BY row_id, file_id, line_no
