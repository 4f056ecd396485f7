WITH loaded AS (
    SELECT user_id, action_type, event_timestamp, device, location
    FROM {{measured_staging}}
    WHERE NOT is_processed AND fits
    UNION ALL
    SELECT user_id, action_type, event_timestamp, device, location
    FROM {{judged_elements}}
    WHERE status = 'ok' AND fits
)
SELECT *,
    user_id NOT IN (SELECT user_id FROM dim_users) AS new_user,
    action_type NOT IN (SELECT action_type FROM dim_actions) AS new_action
FROM loaded
