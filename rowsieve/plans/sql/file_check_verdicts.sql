WITH unmet AS (
    SELECT file_id,
           string_agg(DISTINCT rule_no::VARCHAR, ',' ORDER BY rule_no::VARCHAR)
               FILTER (outcome IS NOT TRUE) AS numbers
    FROM contract_outcomes
    GROUP BY file_id
)
SELECT file_id, if(numbers IS NULL, 'Success', 'Error') AS check_status,
       coalesce(numbers, '') AS unmet_rules,
       if(numbers IS NULL, 'The data passed the test, everything is fine!',
          'We found errors in the data:') AS verdict
FROM unmet
