-- The employee schema, depth-first.
SELECT * FROM (VALUES
    (1, 'Code', 'Code', 'bigint', 1, 1),
    (2, 'ContractExpDate', 'ContractExpDate', 'string', 1, 2),
    (3, 'EmpID', 'EmpID', 'bigint', 1, 3),
    (4, 'EmpName', 'EmpName', 'string', 1, 4),
    (5, 'EmpNo', 'EmpNo', 'bigint', 1, 5),
    (6, 'key', 'key', 'array<struct>', 1, 6),
    (7, 'key.Code', 'Code', 'string', 2, 1),
    (8, 'key.Id', 'Id', 'string', 2, 2),
    (9, 'key.Ntwk', 'Ntwk', 'bigint', 2, 3)
) AS t(field_no, field_path, expected_name, expected_type, expected_depth, expected_order)
