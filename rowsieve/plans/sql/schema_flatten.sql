SELECT file_id, field_no, field_id, depth, field_path, field_type, is_nullable FROM reachable_fields
