WITH errors AS (
    SELECT empid, nullif(concat_ws(',',
               if(NOT r1, '!( length(Ntwk) = 6 )', NULL),
               if(NOT r2, '!((CODE = ID OR (ID = ''TOR'' AND CODE = ''EXP'')))', NULL),
               if(NOT r3, '!( count = 1 )', NULL)), '') AS child_error
    FROM judged_children
    WHERE key_count IS NOT NULL AND (r1 AND r2 AND r3) IS NOT NULL
), details AS (
    SELECT empid,
           coalesce(string_agg(DISTINCT child_error, ', ' ORDER BY child_error), '') AS detail
    FROM errors
    GROUP BY empid
), headers AS (
    SELECT empid, if(count(*) = 1, '', '!( count = 1 )') AS header
    FROM employee_records
    GROUP BY empid
)
SELECT DISTINCT code, contractexpdate, empid, empname, empno, key_list,
       header || ' ' || detail AS error,
       if(header = '' AND detail = '', 'valid', 'invalid') AS status
FROM employee_records JOIN headers USING (empid) JOIN details USING (empid)
