-- Each JSON file's united fields. A path is a list of steps: '.name' or '[]'.
WITH RECURSIVE walk(file_id, steps, value) AS (
    SELECT file_id, []::VARCHAR[], doc FROM json_documents WHERE doc IS NOT NULL
    UNION ALL
    SELECT file_id,
           list_append(steps, if(json_type(walk.value) = 'ARRAY', '[]', '.' || item.key)),
           item.value
    FROM walk, json_each(if(json_type(walk.value) = 'ARRAY' AND json_array_length(walk.value) = 0,
                            '[null]'::JSON, walk.value)) AS item
    WHERE json_type(walk.value) IN ('OBJECT', 'ARRAY')
), places AS (
    SELECT file_id, steps,
           list_sort(list(DISTINCT replace(json_type(value), 'UBIGINT', 'BIGINT'))
                     FILTER (json_type(value) <> 'NULL')) AS kinds,
           CASE WHEN kinds = ['BIGINT'] THEN 'bigint'
                WHEN kinds IN (['DOUBLE'], ['BIGINT', 'DOUBLE']) THEN 'double'
                WHEN kinds = ['BOOLEAN'] THEN 'boolean'
                WHEN kinds = ['OBJECT'] THEN 'struct'
                WHEN kinds = ['ARRAY'] THEN 'array'
                ELSE 'string' END AS kind,
           kinds IS NOT NULL AS has_values
    FROM walk
    GROUP BY file_id, steps
), listed(file_id, steps, names, n_arrays, in_nested_array, kind, has_values) AS (
    SELECT file_id, steps, []::VARCHAR[], 0, false, kind, has_values FROM places WHERE len(steps) = 0
    UNION ALL
    SELECT p.file_id, p.steps,
           if(p.steps[-1] = '[]', names, list_append(names, substr(p.steps[-1], 2))),
           if(p.steps[-1] = '[]', n_arrays + 1, 0),
           in_nested_array OR (p.steps[-1] <> '[]' AND n_arrays > 1),
           p.kind, p.has_values
    FROM listed JOIN places p
      ON p.file_id = listed.file_id AND len(p.steps) > 0 AND array_pop_back(p.steps) = listed.steps
    WHERE listed.kind <> 'string'
)
SELECT file_id, names, in_nested_array, has_values,
       repeat('array<', n_arrays) || kind || repeat('>', n_arrays) AS field_type
FROM listed
WHERE kind <> 'array' AND len(steps) > 0
