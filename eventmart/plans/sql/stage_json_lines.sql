SELECT user_id, action_type, event_timestamp, device, location, false AS is_processed
FROM {{judged_lines}}
WHERE status = 'ok'
