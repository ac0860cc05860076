WITH files AS (
    SELECT file_id, count(*) AS n_rows, count(*) FILTER (status = 'valid') AS n_valid,
           CASE WHEN file_id IN (SELECT replaces_file_id FROM feed_files
                                 WHERE replaces_file_id <> feed_files.file_id) THEN 'superseded'
                WHEN n_valid * 5 >= n_rows * 4 THEN 'published'
                ELSE 'held' END AS decision
    FROM distinct_contracts
    GROUP BY file_id
)
SELECT *, if(decision = 'published', n_valid, 0) AS published_rows FROM files
