WITH weeks AS (
    SELECT DISTINCT user_key, date_trunc('week', event_timestamp)::DATE AS week FROM fact_user_actions
), users AS (
    SELECT user_key, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM weeks GROUP BY user_key
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, cohort_users, count(*) AS active_users,
    count(*) / cohort_users AS retention
FROM weeks JOIN users USING (user_key)
GROUP BY cohort_week, week_offset, cohort_users
