WITH documents AS (
    SELECT event_type, if(try(json_type(props)) = 'OBJECT', props, NULL)::JSON AS doc FROM events
), fields AS (
    SELECT event_type, item.key AS field_name,
           CASE WHEN item.type = 'VARCHAR' THEN 'string'
                WHEN regexp_full_match(item.value::VARCHAR, '-?[0-9]+') THEN 'integer'
                WHEN item.type = 'DOUBLE' THEN 'fraction'
                ELSE lower(item.type) END AS value_kind
    FROM documents, json_each(doc) AS item
    UNION ALL
    SELECT event_type, 'k', 'absent' FROM documents WHERE NOT json_exists(doc, '$.k')
    UNION ALL
    SELECT event_type, NULL, 'unparsable' FROM documents WHERE doc IS NULL
)
SELECT event_type, field_name, value_kind, count(*) AS n_rows,
       (field_name = 'k' AND value_kind = 'integer') IS TRUE AS expected
FROM fields
GROUP BY event_type, field_name, value_kind
