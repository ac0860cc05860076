-- The non-blank JSON lines; doc is null where a line is no object.
SELECT file_id, line_no,
       if(try(json_type(line_text)) = 'OBJECT', line_text, NULL)::JSON AS doc
FROM employee_json_lines
WHERE trim(line_text, ' ') <> ''
