SELECT user_id, count(*) AS events, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
    last(action_type ORDER BY event_timestamp, record_id) AS last_action,
    last(device ORDER BY event_timestamp, record_id) AS last_device,
    last(location ORDER BY event_timestamp, record_id) AS last_location
FROM {{judged_lines}}
WHERE status = 'ok'
GROUP BY user_id
