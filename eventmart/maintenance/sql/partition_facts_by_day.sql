SELECT event_timestamp::DATE AS event_date, count(*) AS fact_rows, count(DISTINCT user_key) AS users,
    min(fact_key) AS min_fact_key, max(fact_key) AS max_fact_key,
    min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM fact_user_actions
GROUP BY ALL
