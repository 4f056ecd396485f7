SELECT file_id,
    CASE
        WHEN regexp_full_match(try(json(body))::VARCHAR, 'null|false|""|-?0(\.0+)?|\[\]|\{\}') THEN 'empty'
        WHEN try(json_type(body)) IS DISTINCT FROM 'ARRAY' THEN 'bad_file'
        WHEN staged_rows = 0 THEN 'no_valid_rows'
        ELSE 'archived'
    END AS outcome,
    staged_rows + rejected_rows AS raw_records,
    staged_rows
FROM landing_files JOIN {{extract_restart}} USING (file_id)
