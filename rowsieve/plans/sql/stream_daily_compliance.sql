SELECT sent_at::DATE AS sent_day, rule_no, count(*) AS n_rows, count(*) FILTER (outcome) AS n_passed,
       n_passed / n_rows AS compliance, n_passed * 10 < n_rows * 9 AS alert
FROM contract_outcomes
WHERE sent_at IS NOT NULL
GROUP BY sent_day, rule_no
