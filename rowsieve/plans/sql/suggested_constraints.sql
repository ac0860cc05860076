WITH lengths AS (
    SELECT column_name, length(value) AS size, (sent_at < TIMESTAMP '2025-06-01') IS TRUE AS training
    FROM contract_values
), learned AS (
    SELECT column_name, count(size) * 100 >= count(training) * 99 AS required,
           list_sort(list(size) FILTER (size IS NOT NULL)) AS sizes,
           sizes[(2 * count(size) + 99) // 100]::INTEGER AS min_length,
           sizes[(98 * count(size) + 99) // 100]::INTEGER AS max_length
    FROM (SELECT unnest(['empname', 'contractexpdate', 'empno', 'id', 'code']) AS column_name)
    LEFT JOIN (FROM lengths WHERE training) USING (column_name)
    GROUP BY column_name
)
SELECT column_name, required, min_length, max_length,
       count(training) FILTER (if(size IS NULL, NOT required, size BETWEEN min_length AND max_length))
           / nullif(count(training), 0) AS test_compliance
FROM learned LEFT JOIN (FROM lengths WHERE NOT training) USING (column_name)
GROUP BY ALL
