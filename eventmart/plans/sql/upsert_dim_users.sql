SELECT user_id, false AS is_new FROM dim_users
UNION ALL
SELECT DISTINCT user_id, true
FROM stg_logs ANTI JOIN dim_users USING (user_id)
WHERE NOT is_processed AND length(user_id) <= 50
