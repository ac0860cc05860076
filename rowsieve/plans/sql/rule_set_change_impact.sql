WITH verdicts AS (
    SELECT row_id, file_id, rule_set,
           CASE WHEN bool_or(NOT outcome) THEN 'invalid' WHEN bool_or(outcome IS NULL) THEN 'unknown'
                ELSE 'valid' END AS verdict
    FROM catalog_outcomes
    GROUP BY row_id, file_id, rule_set
)
SELECT sender, earlier.verdict AS old_status, later.verdict AS new_status, count(*) AS n_rows
FROM verdicts earlier
JOIN verdicts later USING (row_id, file_id)
LEFT JOIN feed_files USING (file_id)
WHERE earlier.rule_set = 'intake_v1' AND later.rule_set = 'intake_v2'
GROUP BY ALL
