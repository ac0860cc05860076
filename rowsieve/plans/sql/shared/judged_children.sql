-- Every child of every loaded employee record, with the outcome of each child rule.
SELECT file_id, line_no, sent_at, empid, child_no::INTEGER AS child_no,
       child.code AS code, child.id AS id, child.ntwk AS ntwk,
       CASE WHEN empid IS NOT NULL AND child.id IS NOT NULL
            THEN count(*) OVER (PARTITION BY empid, child.id) END AS key_count,
       length(child.ntwk::VARCHAR) = 6 AS r1,
       child.code = child.id OR (child.id = 'TOR' AND child.code = 'EXP') AS r2,
       key_count = 1 AS r3
FROM (SELECT *, unnest(key_list) AS child, generate_subscripts(key_list, 1) AS child_no
      FROM employee_records)
