WITH declared AS (
    SELECT file_id, field_path, min(field_type) AS declared_type FROM reachable_fields GROUP BY ALL
), found AS (
    SELECT file_id, array_to_string(names, '.') AS field_path,
           min(field_type) AS found_type, bool_or(has_values) AS is_filled
    FROM inferred_fields
    GROUP BY ALL
)
SELECT file_id, field_path,
       CASE WHEN declared_type IS NULL THEN 'undeclared'
            WHEN found_type IS NULL THEN 'not_found'
            WHEN is_filled AND declared_type <> found_type THEN 'type' END AS finding,
       declared_type, found_type
FROM declared FULL JOIN found USING (file_id, field_path)
WHERE finding IS NOT NULL
  AND file_id IN (SELECT file_id FROM schema_fields)
  AND file_id IN (SELECT file_id FROM employee_json_lines)
