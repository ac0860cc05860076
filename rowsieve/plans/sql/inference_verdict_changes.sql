WITH numbers AS (
    SELECT file_id, line_no, fields[3] AS empno_text,
           if(regexp_full_match(empno_text, '[+-]?[0-9]+'), TRY_CAST(empno_text AS BIGINT), NULL)
               AS empno_number,
           length(empno_text) BETWEEN 6 AND 8 AS passes_as_text,
           length(empno_number::VARCHAR) BETWEEN 6 AND 8 AS passes_as_number
    FROM split_csv_lines
    WHERE NOT is_header AND fields[3] IS NOT NULL
)
SELECT * FROM numbers
WHERE passes_as_text <> passes_as_number
  AND file_id NOT IN (SELECT file_id FROM numbers WHERE empno_number IS NULL)
