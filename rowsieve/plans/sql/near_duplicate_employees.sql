WITH people AS (
    SELECT DISTINCT empid, contractexpdate,
           translate(empname, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM employee_records
    WHERE length(empname) >= 8
)
SELECT a.empid AS empid_a, b.empid AS empid_b, min(if(a.name = b.name, 0, 1)) AS distance
FROM people a JOIN people b ON a.contractexpdate = b.contractexpdate AND a.empid < b.empid
-- DuckDB's edit distance counts bytes, so each place is tried as that of the edit.
WHERE abs(length(a.name) - length(b.name)) <= 1
  AND list_bool_or(list_transform(range(length(a.name) + 1), lambda place:
          left(a.name, place) = left(b.name, place)
          AND (substr(a.name, place + 2) = substr(b.name, place + 2)
               OR substr(a.name, place + 1) = substr(b.name, place + 2)
               OR substr(a.name, place + 2) = substr(b.name, place + 1))))
GROUP BY ALL
