WITH children AS (
    SELECT DISTINCT * FROM judged_children WHERE ntwk IS NOT NULL
), learned AS (
    SELECT ntwk, id AS suggested_id, count(*) AS support,
           count(*) / sum(count(*)) OVER (PARTITION BY ntwk) AS confidence
    FROM children
    WHERE r2
    GROUP BY ntwk, id
    QUALIFY row_number() OVER (PARTITION BY ntwk ORDER BY count(*) DESC, id) = 1
)
SELECT file_id, line_no, child_no, id, code, ntwk, suggested_id, support, confidence
FROM children JOIN learned USING (ntwk)
WHERE r2 IS NOT TRUE
