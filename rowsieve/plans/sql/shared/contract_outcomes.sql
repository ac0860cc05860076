-- Every judged row once for each rule.
SELECT *, unnest([1, 2, 3, 4]) AS rule_no, unnest([r1, r2, r3, r4]) AS outcome
FROM judged_contracts
