WITH counts AS (
    SELECT column_name, value, count(*) AS n FROM contract_values GROUP BY ALL
    UNION ALL
    SELECT unnest(['empname', 'contractexpdate', 'empno', 'id', 'code']), NULL, 0
)
SELECT column_name,
       sum(if(value IS NULL, n, 0))::BIGINT AS n_null,
       sum(if(trim(value, ' ') = '', n, 0))::BIGINT AS n_blank,
       count(value) AS n_distinct,
       count(value) FILTER (n = 1) AS n_once,
       min(length(value))::INTEGER AS min_length,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(n) FILTER (value IS NOT NULL) AS top_count
FROM counts
GROUP BY column_name
