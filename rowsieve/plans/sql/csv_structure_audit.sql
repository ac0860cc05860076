WITH headers AS (
    SELECT file_id, text AS header_text, fields AS header FROM split_csv_lines WHERE is_header
), classified AS (
    SELECT file_id, line_no,
           CASE WHEN is_header THEN 'header'
                WHEN text = header_text THEN 'repeated'
                WHEN raw_fields[-1] LIKE '"%'
                 AND replace(substr(raw_fields[-1], 2), '\"', '') NOT LIKE '%"%' THEN 'open'
                WHEN len(fields) < len(header) THEN 'few'
                WHEN len(fields) > len(header) THEN 'many'
                ELSE 'sound' END AS class
    FROM split_csv_lines JOIN headers USING (file_id)
)
SELECT file_id,
       list_transform(any_value(header), lambda name: lower(name))
           IS NOT DISTINCT FROM ['empname', 'contractexpdate', 'empno', 'id', 'code'] AS header_ok,
       count(*) FILTER (class IS NULL) AS blank_lines,
       count(*) FILTER (class = 'repeated') AS repeated_headers,
       count(*) FILTER (class = 'open') AS open_quotes,
       count(*) FILTER (class = 'few') AS too_few,
       count(*) FILTER (class = 'many') AS too_many,
       count(*) FILTER (class = 'sound') AS sound_lines
FROM contract_csv_lines
LEFT JOIN classified USING (file_id, line_no)
LEFT JOIN headers USING (file_id)
GROUP BY file_id
