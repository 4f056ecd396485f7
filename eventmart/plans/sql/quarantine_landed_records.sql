WITH rejected AS (
    SELECT file_id, element_no, status FROM {{judged_elements}} WHERE status <> 'ok'
    UNION ALL
    SELECT file_id, NULL, outcome FROM {{archive_landing_files}} WHERE outcome = 'bad_file'
)
SELECT *,
    CASE status
        WHEN 'missing' THEN 'Missing user_id or action_type'
        WHEN 'bad_ts' THEN 'Unreadable timestamp'
        WHEN 'not_object' THEN 'Not a JSON object'
        ELSE 'Not a JSON array file'
    END AS error_reason
FROM rejected
