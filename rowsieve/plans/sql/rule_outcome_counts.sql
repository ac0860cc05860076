SELECT rule_no,
       count(*) FILTER (outcome) AS n_true,
       count(*) FILTER (NOT outcome) AS n_false,
       count(status) FILTER (outcome IS NULL) AS n_unknown,
       count(*) FILTER (outcome IS NOT TRUE
                        AND len(list_filter([r1, r2, r3, r4], lambda r: r)) = 3) AS only_obstacle,
       count(*) FILTER (len(list_filter([r1, r2, r3, r4][:rule_no], lambda r: r)) = rule_no)
           AS still_valid
FROM (SELECT unnest([1, 2, 3, 4]) AS rule_no) LEFT JOIN contract_outcomes USING (rule_no)
GROUP BY rule_no
