WITH ranked AS (
    SELECT *, [new_value] AS fix, if(decision = 'fix', field_name, NULL) AS fixes,
           row_number() OVER (ORDER BY reviewed_at, review_id) AS place
    FROM row_reviews
), latest AS (
    SELECT file_id, line_no, arg_max(decision, place) AS last_decision,
           arg_max(fix, place) FILTER (fixes = 'empname') AS new_name,
           arg_max(fix, place) FILTER (fixes = 'contractexpdate') AS new_date,
           arg_max(fix, place) FILTER (fixes = 'empno') AS new_number,
           arg_max(fix, place) FILTER (fixes = 'id') AS new_id,
           arg_max(fix, place) FILTER (fixes = 'code') AS new_code
    FROM ranked
    GROUP BY file_id, line_no
), fixed AS (
    SELECT file_id, line_no, last_decision,
           coalesce(new_name, [empname])[1] AS empname,
           coalesce(new_date, [contractexpdate])[1] AS contractexpdate,
           coalesce(new_number, [empno])[1] AS empno,
           coalesce(new_id, [id])[1] AS id,
           coalesce(new_code, [code])[1] AS code
    FROM distinct_contracts LEFT JOIN latest USING (file_id, line_no)
    WHERE status <> 'valid'
)
SELECT * EXCLUDE (last_decision),
       CASE WHEN last_decision = 'reject' THEN 'rejected'
            WHEN last_decision = 'waive' THEN 'waived'
            WHEN empname IS NOT NULL AND regexp_full_match(contractexpdate, '\d{4}-\d\d-\d\d')
             AND TRY_CAST(contractexpdate AS DATE) >= DATE '2025-07-01'
             AND length(empno) BETWEEN 6 AND 8 AND length(id) = 3 AND id = code THEN 'released'
            ELSE 'held' END AS outcome
FROM fixed
