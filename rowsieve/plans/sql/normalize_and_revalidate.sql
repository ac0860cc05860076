WITH trimmed AS (
    SELECT file_id, line_no, status AS status_before,
           [empname, contractexpdate, empno, id, code] AS original,
           list_transform(original, lambda value: nullif(trim(value, ' '), '')) AS fields,
           fields[2] AS day,
           CASE WHEN regexp_full_match(day, '\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4}')
                     THEN day[7:10] || '-' || day[4:5] || '-' || day[1:2]
                WHEN regexp_full_match(day, '\d{8}')
                     THEN day[1:4] || '-' || day[5:6] || '-' || day[7:8]
                WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN day END AS iso_day,
           if(iso_day >= '0001', TRY_CAST(iso_day AS DATE), NULL) AS new_end
    FROM distinct_contracts
), cleaned AS (
    SELECT *, fields[1] AS empname, if(new_end IS NULL, day, iso_day) AS contractexpdate,
           fields[3] AS empno,
           translate(fields[4], 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS id,
           translate(fields[5], 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
    FROM trimmed
)
SELECT file_id, line_no, empname, contractexpdate, empno, id, code, status_before,
       CASE empname IS NOT NULL AND new_end >= DATE '2025-07-01' AND length(empno) BETWEEN 6 AND 8
            AND length(id) = 3 AND id = code
            WHEN true THEN 'valid' WHEN false THEN 'invalid' ELSE 'unknown' END AS status_after
FROM cleaned
WHERE [empname, contractexpdate, empno, id, code] IS DISTINCT FROM original
