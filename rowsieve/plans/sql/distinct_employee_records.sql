SELECT code, contractexpdate, empid, empname, empno, key_list, count(*) AS copies
FROM employee_records
GROUP BY ALL
