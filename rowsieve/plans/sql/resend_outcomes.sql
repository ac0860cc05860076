WITH shares AS (
    SELECT file_id, count(*) FILTER (status = 'valid') / count(*) AS share
    FROM distinct_contracts
    GROUP BY file_id
)
SELECT f.file_id, f.replaces_file_id, f.sender,
       later.share AS valid_share, earlier.share AS replaced_share,
       CASE WHEN later.share > earlier.share THEN 'better'
            WHEN later.share < earlier.share THEN 'worse' ELSE 'same' END AS outcome
FROM feed_files f
JOIN shares later ON later.file_id = f.file_id
JOIN shares earlier ON earlier.file_id = f.replaces_file_id
WHERE f.file_id <> f.replaces_file_id
