SELECT file_id, element_no, user_id, action_type, event_timestamp, device, location
FROM {{judged_elements}}
WHERE status = 'ok'
