-- The records among the JSON lines, read by the employee schema.
SELECT file_id, line_no,
       if(json_type(doc, '$.Code') LIKE '%BIGINT', TRY_CAST(doc ->> '$.Code' AS BIGINT), NULL) AS code,
       doc ->> '$.ContractExpDate' AS contractexpdate,
       if(json_type(doc, '$.EmpID') LIKE '%BIGINT', TRY_CAST(doc ->> '$.EmpID' AS BIGINT), NULL) AS empid,
       doc ->> '$.EmpName' AS empname,
       if(json_type(doc, '$.EmpNo') LIKE '%BIGINT', TRY_CAST(doc ->> '$.EmpNo' AS BIGINT), NULL) AS empno,
       CASE WHEN json_type(doc, '$.key') = 'ARRAY'
             AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.key[*]'))
            THEN list_transform(json_extract(doc, '$.key[*]'), lambda child:
                 CASE WHEN json_type(child) = 'OBJECT' THEN struct_pack(
                      code := child ->> '$.Code',
                      id := child ->> '$.Id',
                      ntwk := if(json_type(child, '$.Ntwk') LIKE '%BIGINT',
                                 TRY_CAST(child ->> '$.Ntwk' AS BIGINT), NULL)) END) END AS key_list
FROM json_documents
WHERE doc IS NOT NULL
