WITH compared AS (
    SELECT file_id, field_no, depth = expected_depth AS same_depth,
           CASE WHEN field_name <> expected_name THEN 'name'
                WHEN field_type <> expected_type THEN 'type' END AS difference
    FROM reachable_fields LEFT JOIN expected_fields USING (field_no)
)
SELECT file_id, count(field_no)::INTEGER AS n_fields,
       if(n_fields <> 9, 'size', coalesce(arg_min(difference, field_no), 'match')) AS finding,
       if(n_fields = 9, min(field_no) FILTER (difference IS NOT NULL), NULL) AS first_difference,
       finding = 'match' AND bool_and(same_depth) AS strict_match
FROM (SELECT DISTINCT file_id FROM schema_fields) LEFT JOIN compared USING (file_id)
GROUP BY file_id
