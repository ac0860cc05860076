SELECT sender, field_path,
       count(*) FILTER (state = 'absent') AS n_absent,
       count(*) FILTER (state = 'null') AS n_null,
       count(*) FILTER (state = 'mistyped') AS n_mistyped,
       count(*) FILTER (state = 'typed') AS n_typed
FROM json_field_states LEFT JOIN feed_files USING (file_id)
GROUP BY sender, field_path
