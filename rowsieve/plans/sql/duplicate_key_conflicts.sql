WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY empid
                                 ORDER BY sent_at DESC NULLS LAST, file_id DESC, line_no DESC) AS place
    FROM (SELECT DISTINCT * FROM employee_records WHERE empid IS NOT NULL)
)
SELECT empid, count(*) AS n_records,
       concat_ws(',', if(count(DISTINCT [code]) > 1, 'code', NULL),
                      if(count(DISTINCT [contractexpdate]) > 1, 'contractexpdate', NULL),
                      if(count(DISTINCT [empname]) > 1, 'empname', NULL),
                      if(count(DISTINCT [empno]) > 1, 'empno', NULL),
                      if(count(DISTINCT [key_list]) > 1, 'key_list', NULL)) AS conflicts,
       arg_min(file_id, place) AS keep_file_id, arg_min(line_no, place) AS keep_line_no
FROM ranked
GROUP BY empid
HAVING count(*) > 1
