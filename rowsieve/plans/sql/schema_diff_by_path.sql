WITH actual AS (
    SELECT * FROM reachable_fields
    QUALIFY row_number() OVER (PARTITION BY file_id, field_path ORDER BY field_id) = 1
), wanted AS (
    SELECT * FROM (SELECT DISTINCT file_id FROM schema_fields), expected_fields
), compared AS (
    SELECT file_id, field_path,
           unnest([if(field_type IS NULL, 'missing', NULL),
                   if(expected_type IS NULL, 'extra', NULL),
                   if(field_type <> expected_type, 'type', NULL),
                   if(field_order <> expected_order, 'order', NULL),
                   if(NOT is_nullable AND expected_type IS NOT NULL, 'nullability', NULL)])
               AS difference,
           expected_type, field_type AS actual_type
    FROM actual FULL JOIN wanted USING (file_id, field_path)
)
SELECT * FROM compared WHERE difference IS NOT NULL
