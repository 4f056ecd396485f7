SELECT fact_key, user_id, action_type, event_timestamp, device, location
FROM fact_user_actions JOIN dim_users USING (user_key) JOIN dim_actions USING (action_key)
