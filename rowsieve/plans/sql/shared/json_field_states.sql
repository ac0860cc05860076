-- Each expected field of each record and of each object in its key array.
SELECT file_id, line_no, prefix || name AS field_path,
       json_type(object, '$.' || name) AS found,
       CASE WHEN found IS NULL THEN 'absent'
            WHEN found = 'NULL' THEN 'null'
            WHEN wanted = 'string' AND found = 'VARCHAR' THEN 'typed'
            WHEN wanted = 'bigint' AND found LIKE '%BIGINT'
             AND TRY_CAST(json_extract_string(object, '$.' || name) AS BIGINT) IS NOT NULL
                 THEN 'typed'
            WHEN wanted = 'array' AND found = 'ARRAY'
             AND list_has_all(['OBJECT', 'NULL'], json_type(object, '$.key[*]')) THEN 'typed'
            ELSE 'mistyped' END AS state
FROM (SELECT file_id, line_no, doc AS object, '' AS prefix,
             unnest(['Code', 'ContractExpDate', 'EmpID', 'EmpName', 'EmpNo', 'key']) AS name,
             unnest(['bigint', 'string', 'bigint', 'string', 'bigint', 'array']) AS wanted
      FROM json_documents
      UNION ALL
      SELECT file_id, line_no, child, 'key.',
             unnest(['Code', 'Id', 'Ntwk']), unnest(['string', 'string', 'bigint'])
      FROM (SELECT *, unnest(json_extract(doc, '$.key[*]')) AS child FROM json_documents))
WHERE json_type(object) = 'OBJECT'
