SELECT record_id, user_id, action_type, event_timestamp, device, location
FROM {{judged_lines}}
WHERE status = 'ok' AND fits
