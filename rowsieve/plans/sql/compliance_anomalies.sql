WITH files AS (
    SELECT file_id, rule_no, sender, arrived_at, count(*) FILTER (outcome) / count(*) AS compliance
    FROM contract_outcomes JOIN feed_files USING (file_id)
    WHERE sender IS NOT NULL
    GROUP BY ALL
)
SELECT file_id, rule_no, sender, compliance, avg(compliance) OVER history AS baseline,
       baseline - 3 * stddev_samp(compliance) OVER history AS lower_limit
FROM files
WINDOW history AS (PARTITION BY sender, rule_no ORDER BY arrived_at, file_id
                   ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER history >= 5 AND compliance < lower_limit - 0.000001
