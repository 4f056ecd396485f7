WITH windows AS (
    SELECT user_key, event_timestamp,
        count(*) OVER (
            PARTITION BY user_key ORDER BY epoch_us(event_timestamp) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
        ) AS in_window
    FROM fact_user_actions
)
SELECT user_id, max(in_window) AS peak_events,
    first(event_timestamp ORDER BY in_window DESC, event_timestamp) AS peak_start, count(*) AS total_events
FROM windows JOIN dim_users USING (user_key)
GROUP BY user_key, user_id
HAVING max(in_window) >= 20
