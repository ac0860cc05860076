SELECT file_id, line_no, contractexpdate,
       if(since IS NULL, 'valid', 'invalid') AS status, since AS invalid_since
FROM (SELECT *, CASE WHEN status = 'invalid' THEN DATE '2025-07-01'
                     WHEN ends_on < DATE '2025-08-01' THEN DATE '2025-08-01'
                     WHEN ends_on < DATE '2025-09-01' THEN DATE '2025-09-01' END AS since
      FROM distinct_contracts
      WHERE status <> 'unknown')
