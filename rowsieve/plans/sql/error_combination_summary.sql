SELECT failed_rules, count(*) AS n_rows, count(DISTINCT file_id) AS n_files,
       count(*) / sum(count(*)) OVER () AS share
FROM judged_contracts
WHERE status = 'invalid'
GROUP BY failed_rules
