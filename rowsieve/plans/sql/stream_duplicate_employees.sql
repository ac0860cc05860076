SELECT empid, count(*) AS n_records, count(DISTINCT file_id) AS n_files,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM (SELECT DISTINCT empid, file_id, line_no, sent_at FROM employee_records WHERE empid IS NOT NULL)
GROUP BY empid
HAVING count(*) > 1
