SELECT record_id, payload, 'Missing user_id or action_type' AS error_reason, missing_fields
FROM {{judged_lines}}
WHERE status = 'missing'
