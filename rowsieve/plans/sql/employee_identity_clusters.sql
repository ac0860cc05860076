WITH RECURSIVE pairs AS (
    SELECT DISTINCT empid, empno FROM employee_records WHERE empid IS NOT NULL
), stars AS (
    SELECT empid AS a, min(empid) OVER (PARTITION BY empno) AS b FROM pairs WHERE empno IS NOT NULL
), edges AS (
    SELECT a, b FROM stars UNION SELECT b, a FROM stars
), reached(empid, start) AS (
    SELECT empid, empid FROM pairs
    UNION
    SELECT b, start FROM reached JOIN edges ON a = empid WHERE start < b
), members AS (
    SELECT empid, min(start) AS cluster_id FROM reached GROUP BY empid
), sizes AS (
    SELECT cluster_id, count(DISTINCT empid) AS n_ids, count(DISTINCT empno) AS n_numbers
    FROM members JOIN pairs USING (empid)
    GROUP BY cluster_id
)
SELECT empid, cluster_id, n_ids, n_numbers FROM members JOIN sizes USING (cluster_id)
