SELECT user_id, action_type, event_timestamp, device, location, false AS is_new
FROM fact_user_actions LEFT JOIN dim_users USING (user_key) LEFT JOIN dim_actions USING (action_key)
UNION ALL
SELECT user_id, action_type, event_timestamp, device, location, true
FROM {{measured_staging}}
WHERE NOT is_processed AND fits
