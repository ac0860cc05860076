WITH under_id AS (
    SELECT empid, bool_or(id IS NOT NULL) AS any_id,
           bool_or(id IS NOT NULL AND (r1 AND r2 AND r3) IS NOT NULL) AS any_decided
    FROM judged_children
    GROUP BY empid
)
SELECT DISTINCT file_id, line_no, empid,
       CASE WHEN empid IS NULL THEN 'null_empid' WHEN any_id IS NULL THEN 'no_children'
            WHEN NOT any_id THEN 'null_child_ids' ELSE 'undecided_children' END AS reason
FROM employee_records LEFT JOIN under_id USING (empid)
WHERE any_decided IS NOT TRUE
