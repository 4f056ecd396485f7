WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY user_key, action_type) AS frequency
    FROM fact_user_actions JOIN dim_actions USING (action_key)
)
SELECT user_id, count(fact_key) AS events, count(DISTINCT event_timestamp::DATE) AS active_days,
    min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
    first(action_type ORDER BY frequency DESC, action_type) AS top_action,
    last(device ORDER BY event_timestamp, fact_key) FILTER (device IS NOT NULL) AS last_device,
    last(location ORDER BY event_timestamp, fact_key) FILTER (location IS NOT NULL) AS last_location
FROM dim_users LEFT JOIN used USING (user_key)
GROUP BY user_key, user_id
