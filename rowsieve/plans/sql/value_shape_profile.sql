SELECT column_name,
       regexp_replace(regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Z]', 'A', 'g'),
                      '[a-z]', 'a', 'g') AS shape,
       count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
       min(value) AS example
FROM contract_values
WHERE column_name <> 'empname' AND value IS NOT NULL
GROUP BY column_name, shape
