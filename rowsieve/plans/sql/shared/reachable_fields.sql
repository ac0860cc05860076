-- The declared fields that hang from a top-level field of their file, numbered depth-first.
WITH RECURSIVE tree AS (
    SELECT *, 1 AS depth, field_name AS field_path, [field_order, field_id] AS sort_key
    FROM schema_fields
    WHERE parent_field_id IS NULL
    UNION ALL
    SELECT f.*, depth + 1, field_path || '.' || f.field_name, sort_key || [f.field_order, f.field_id]
    FROM tree JOIN schema_fields f ON f.parent_field_id = tree.field_id AND f.file_id = tree.file_id
)
SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY sort_key)::INTEGER AS field_no FROM tree
