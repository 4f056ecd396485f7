WITH days AS (SELECT DISTINCT user_key, event_timestamp::DATE AS day FROM fact_user_actions)
SELECT event_date,
    count(DISTINCT user_key) FILTER (day = event_date) AS users_1d,
    count(DISTINCT user_key) FILTER (day > event_date - 7) AS users_7d,
    count(DISTINCT user_key) AS users_28d,
    users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT day AS event_date FROM days) JOIN days ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
