WITH steps AS (
    SELECT sender, feed, file_id,
           lag(file_id) OVER (PARTITION BY sender, feed ORDER BY arrived_at, file_id)
               AS previous_file_id
    FROM feed_files
    WHERE sender IS NOT NULL AND file_id IN (SELECT file_id FROM schema_fields)
    QUALIFY previous_file_id IS NOT NULL
), later AS (
    SELECT steps.*, field_path, field_type FROM steps JOIN reachable_fields USING (file_id)
), earlier AS (
    SELECT steps.*, field_path, field_type
    FROM steps JOIN reachable_fields f ON f.file_id = previous_file_id
)
SELECT *, 'added' AS drift FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
