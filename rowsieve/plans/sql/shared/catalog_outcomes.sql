-- Every contract row once for each usable rule of the catalog. SQL cannot run text that it finds
-- in a table, so the conditions of the standard catalog are spelled out here by rule_id.
WITH numbered AS (
    SELECT *, row_number() OVER () AS row_id FROM judged_contracts
), single_rules AS (
    SELECT row_id, file_id, line_no, status,
           unnest(range(10, 151, 10)) AS rule_id,
           unnest([
               empname IS NOT NULL,
               contractexpdate LIKE '____-__-__',
               length(empno) BETWEEN 5 AND 10,
               id = code OR code IS NULL,
               replace(empname, ' ', '') <> '',
               contractexpdate LIKE '____-__-__' AND contractexpdate >= '2025-06-01',
               length(empno) BETWEEN 4 AND 12,
               regexp_full_match(empno, '[0-9]*'),
               upper(id) = upper(code),
               empname IS NOT NULL OR empno IS NOT NULL,
               coalesce(id, code) IS NOT NULL,
               empname IS NULL OR length(empname) <= 80,
               file_id IS NOT NULL AND line_no > 0,
               empno <> '7700077',
               contractexpdate NOT LIKE '9999%'
           ]) AS outcome
    FROM numbered
), rules_per_field AS (
    SELECT row_id, file_id, line_no, status,
           unnest(range(first_id, first_id + 51, 10)) AS rule_id,
           unnest([
               value IS NOT NULL,
               value <> '',
               value NOT LIKE ' %',
               value NOT LIKE '% ',
               value NOT IN ('N/A', 'n/a', 'NULL', 'none', 'TBD', '?', '-'),
               value IS NULL OR length(value) <= max_length
           ]) AS outcome
    FROM (SELECT *,
                 unnest([empname, contractexpdate, empno, id, code]) AS value,
                 unnest([210, 270, 330, 390, 450]) AS first_id,
                 unnest([120, 10, 10, 3, 3]) AS max_length
          FROM numbered)
)
SELECT * FROM (FROM single_rules UNION ALL FROM rules_per_field) JOIN rule_catalog USING (rule_id)
