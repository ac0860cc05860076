WITH entries AS (
    SELECT file_id, names[-1] AS name, field_type,
           row_number() OVER (PARTITION BY file_id ORDER BY names) AS field_no
    FROM (SELECT file_id, names, field_type FROM inferred_fields WHERE NOT in_nested_array
          UNION
          SELECT file_id, ['_corrupt_record'], 'string' FROM json_documents WHERE doc IS NULL)
), messages AS (
    SELECT file_id, count(name) AS n_fields,
           arg_min(CASE WHEN name <> expected_name THEN 'Name not matching '
                        WHEN field_type <> expected_type THEN 'Data Type not matching ' END
                   || expected_name || ' ' || name, field_no) AS first_difference,
           if(n_fields <> 9, 'Column size is not match...!',
              coalesce(first_difference, 'Schema valid')) AS message
    FROM (SELECT DISTINCT file_id FROM employee_json_lines)
    LEFT JOIN entries USING (file_id)
    LEFT JOIN expected_fields USING (field_no)
    GROUP BY file_id
)
SELECT file_id, message = 'Schema valid' AS passed, message FROM messages
