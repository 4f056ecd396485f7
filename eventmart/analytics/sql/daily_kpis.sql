WITH days AS (
    SELECT user_key, event_timestamp::DATE AS event_date, count(*) AS facts FROM fact_user_actions GROUP BY ALL
), described AS (
    SELECT *, event_date = min(event_date) OVER (PARTITION BY user_key) AS is_new,
        EXISTS (
            SELECT 1 FROM days AS earlier
            WHERE earlier.user_key = days.user_key AND earlier.event_date = days.event_date - 1
        ) AS is_retained
    FROM days
)
SELECT event_date, sum(facts)::BIGINT AS events, count(*) AS active_users, count(*) FILTER (is_new) AS new_users,
    count(*) FILTER (is_retained) AS retained_users, active_users - new_users - retained_users AS resumed_users,
    events / active_users AS events_per_user
FROM described
GROUP BY event_date
