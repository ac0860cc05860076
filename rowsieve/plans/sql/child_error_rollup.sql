WITH errors AS (
    SELECT empid, nullif(concat_ws(',', if(NOT r1, 'network', NULL), if(NOT r2, 'code', NULL),
                                        if(NOT r3, 'repeat', NULL)), '') AS child_error
    FROM judged_children
    WHERE empid IS NOT NULL
)
SELECT empid, count(*) AS n_children, count(child_error) AS n_invalid,
       coalesce(string_agg(DISTINCT child_error, ', ' ORDER BY child_error), '') AS error
FROM errors
GROUP BY empid
