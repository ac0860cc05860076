SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY names)::INTEGER AS field_no,
       array_to_string(names, '.') AS field_path, field_type
FROM inferred_fields
