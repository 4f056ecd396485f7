WITH findings AS (
    SELECT file_id,
        bool_or(status = 'not_object') AS non_object,
        bool_or(status = 'ok' AND json_type(doc, '$.metadata') <> 'OBJECT') AS bad_metadata,
        bool_or(status = 'ok' AND NOT list_has_all(
            ['user_id', 'action_type', 'timestamp', 'metadata', 'device', 'location', 'is_processed', 'load_ts'],
            json_keys(doc)
        )) AS unknown_key,
        count(*) FILTER (status = 'ok') AS valid
    FROM {{judged_elements}}
    GROUP BY file_id
)
SELECT file_id,
    CASE
        WHEN try(json_type(body)) IS DISTINCT FROM 'ARRAY' THEN 'not_array'
        WHEN non_object THEN 'non_object_element'
        WHEN bad_metadata THEN 'bad_metadata'
        WHEN unknown_key THEN 'unknown_key'
        ELSE 'accepted'
    END AS verdict,
    coalesce(valid, 0) AS valid_records,
    CASE WHEN verdict = 'accepted' THEN valid_records ELSE 0 END AS staged_rows
FROM landing_files LEFT JOIN findings USING (file_id)
