WITH cells AS (
    SELECT file_id, is_header, unnest(fields) AS value, generate_subscripts(fields, 1) AS column_no
    FROM split_csv_lines
), tested AS (
    SELECT *, regexp_full_match(value, '[+-]?[0-9]+') AS is_whole
    FROM cells
    WHERE NOT is_header AND value IS NOT NULL
), typed AS (
    SELECT file_id, column_no, count(*) AS n,
           CASE WHEN bool_and(is_whole AND TRY_CAST(value AS INTEGER) IS NOT NULL) THEN 'int'
                WHEN bool_and(is_whole AND TRY_CAST(value AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
                     THEN 'double'
                WHEN bool_and(regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              AND value >= '0001' AND TRY_CAST(value AS DATE) IS NOT NULL) THEN 'date'
                WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean' END AS fitting
    FROM tested
    GROUP BY file_id, column_no
)
SELECT file_id, column_no::INTEGER AS column_no, value AS column_name,
       coalesce(fitting, 'string') AS inferred_type, coalesce(n, 0) AS non_null
FROM cells LEFT JOIN typed USING (file_id, column_no)
WHERE is_header
