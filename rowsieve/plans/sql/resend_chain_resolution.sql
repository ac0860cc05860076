WITH RECURSIVE chains(file_id, original_file_id, resends) AS (
    SELECT file_id, file_id, 0
    FROM feed_files
    WHERE replaces_file_id IS NULL OR replaces_file_id = file_id
       OR replaces_file_id NOT IN (SELECT file_id FROM feed_files)
    UNION ALL
    SELECT f.file_id, original_file_id, resends + 1
    FROM chains JOIN feed_files f
      ON f.replaces_file_id = chains.file_id AND f.file_id <> chains.file_id
)
SELECT file_id, original_file_id, resends,
       original_file_id IS NOT NULL
       AND row_number() OVER (PARTITION BY original_file_id
                              ORDER BY arrived_at DESC, file_id DESC) = 1 AS is_current
FROM feed_files LEFT JOIN chains USING (file_id)
