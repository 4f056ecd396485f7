SELECT action_type, false AS is_new FROM dim_actions
UNION ALL
SELECT DISTINCT action_type, true
FROM stg_logs ANTI JOIN dim_actions USING (action_type)
WHERE NOT is_processed AND length(action_type) <= 50
