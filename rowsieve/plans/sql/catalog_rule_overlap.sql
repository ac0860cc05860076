WITH failures AS (
    SELECT row_id, rule_id, count(*) OVER (PARTITION BY row_id) AS n_rules
    FROM catalog_outcomes
    WHERE NOT outcome
), totals AS (
    SELECT rule_id, count(*) AS n_false, count(*) FILTER (n_rules = 1) AS n_alone
    FROM failures
    GROUP BY rule_id
), together AS (
    SELECT a.rule_id, b.rule_id AS other_id, count(*) AS n_both
    FROM failures a JOIN failures b USING (row_id)
    GROUP BY ALL
)
SELECT rule_id, n_false, n_alone,
       coalesce(list(other_id ORDER BY other_id) FILTER (n_both = n_false AND other_id <> rule_id),
                []) AS covered_by
FROM totals JOIN together USING (rule_id)
GROUP BY rule_id, n_false, n_alone
