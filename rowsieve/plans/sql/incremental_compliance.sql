SELECT arrived_at::DATE AS arrival_day, rule_no, count(*) AS n_rows,
       count(*) FILTER (outcome) AS n_passed,
       sum(n_passed) OVER so_far / sum(n_rows) OVER so_far AS running_compliance
FROM contract_outcomes JOIN feed_files USING (file_id)
GROUP BY arrival_day, rule_no
WINDOW so_far AS (PARTITION BY rule_no ORDER BY arrival_day)
