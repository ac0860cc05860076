-- The non-blank CSV lines with their raw and their unquoted fields.
SELECT *,
       regexp_extract_all(',' || text, ',("(?:\\"|[^"])*"?[^,]*|[^,]*)', 1) AS raw_fields,
       list_transform(raw_fields, lambda f: nullif(
           if(f LIKE '"%', replace(regexp_replace(f, '^"((?:\\"|[^"])*)"?', '\1'), '\"', '"'), f),
           '')) AS fields
FROM (SELECT file_id, line_no,
             line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
             if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text
      FROM contract_csv_lines
      WHERE trim(line_text, ' ') <> '')
