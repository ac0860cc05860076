SELECT rule_no, [empname, contractexpdate, empno, id][rule_no] AS bad_value, count(*) AS approx_rows,
       sum(count(*)) OVER (PARTITION BY rule_no)::BIGINT AS failing_rows
FROM contract_outcomes
WHERE rule_no > 1 AND outcome IS NOT TRUE
GROUP BY rule_no, bad_value
QUALIFY approx_rows * 100 >= failing_rows
