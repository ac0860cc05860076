SELECT file_id, declared_rows, count(line_no) AS loaded_rows,
       count(DISTINCT line_no) FILTER (status = 'valid') AS n_valid,
       count(DISTINCT line_no) FILTER (status = 'invalid') AS n_invalid,
       count(DISTINCT line_no) FILTER (status = 'unknown') AS n_unknown,
       CASE WHEN feed IS NULL THEN 'unregistered'
            WHEN declared_rows IS NULL THEN 'undeclared'
            WHEN count(DISTINCT line_no) < declared_rows THEN 'short'
            WHEN count(DISTINCT line_no) > declared_rows THEN 'over'
            ELSE 'match' END AS finding
FROM judged_contracts FULL JOIN feed_files USING (file_id)
WHERE line_no IS NOT NULL OR feed = 'contracts'
GROUP BY file_id, declared_rows, feed
