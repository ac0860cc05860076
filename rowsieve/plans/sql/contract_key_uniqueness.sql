SELECT file_id, line_no, empno, id,
       if(empno IS NULL, NULL, count(*) OVER (PARTITION BY empno)) AS empno_count,
       if(empno IS NULL OR id IS NULL, NULL, count(*) OVER (PARTITION BY empno, id)) AS pair_count,
       empno_count = 1 AS empno_unique,
       pair_count = 1 AS pair_unique
FROM contract_rows
