WITH scored AS (
    SELECT rule_id, rule_set, check_level, count(*) FILTER (outcome) AS n_passed,
           n_passed / nullif(count(row_id), 0) AS compliance,
           (compliance >= coalesce(min_ratio, 1)) IS NOT TRUE AS failed
    FROM rule_catalog LEFT JOIN (SELECT rule_id, row_id, outcome FROM catalog_outcomes) USING (rule_id)
    -- These drafts of the standard catalog cannot run.
    WHERE rule_id NOT BETWEEN 160 AND 200
    GROUP BY rule_id, rule_set, check_level, min_ratio
)
SELECT rule_id, rule_set, n_passed, compliance, if(failed, 'Failure', 'Success') AS constraint_status,
       CASE WHEN bool_or(failed AND check_level <> 'Warning') OVER suite THEN 'Error'
            WHEN bool_or(failed) OVER suite THEN 'Warning'
            ELSE 'Success' END AS check_status
FROM scored
WINDOW suite AS (PARTITION BY rule_set)
