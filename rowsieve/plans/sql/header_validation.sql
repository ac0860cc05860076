SELECT code, contractexpdate, empid, empname, empno,
       count(*) OVER (PARTITION BY empid) AS id_count,
       if(id_count = 1, '', '!( count = 1 )') AS header_error
FROM employee_records
WHERE empid IS NOT NULL
