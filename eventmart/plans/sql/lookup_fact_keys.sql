SELECT user_id, action_type, event_timestamp, device, location, user_key, action_key,
    user_key IS NOT NULL AND action_key IS NOT NULL AS resolved
FROM stg_logs LEFT JOIN dim_users USING (user_id) LEFT JOIN dim_actions USING (action_type)
WHERE NOT is_processed
