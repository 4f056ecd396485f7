SELECT file_id, element_no,
    CASE
        WHEN json_type(payload) = 'VARCHAR' THEN 'string'
        WHEN json_type(payload) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(payload))
    END AS json_type,
    user_id, action_type, timestamp_text, device, location
FROM {{judged_elements}}
