SELECT sender, rule_no,
       row_number() OVER (PARTITION BY sender, rule_no
                          ORDER BY sent_at DESC NULLS LAST, file_id DESC, line_no DESC)::INTEGER
           AS example_no,
       count(*) OVER (PARTITION BY sender, rule_no) AS n_violations,
       file_id, line_no, empname, contractexpdate, empno, id, code
FROM (SELECT DISTINCT * FROM contract_outcomes WHERE NOT outcome) LEFT JOIN feed_files USING (file_id)
QUALIFY example_no <= 5
