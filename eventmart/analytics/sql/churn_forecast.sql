SELECT user_key, count(*) FILTER (is_prior) AS prior_events, max(event_timestamp) FILTER (is_prior) AS last_seen,
    bool_and(is_prior OR event_timestamp >= TIMESTAMP '2024-03-25') AS churned
FROM (SELECT *, event_timestamp < TIMESTAMP '2024-03-11' AS is_prior FROM fact_user_actions)
GROUP BY user_key
HAVING prior_events > 0
