WITH counts AS (
    SELECT event_timestamp::DATE AS day, action_type AS action, count(*) AS facts
    FROM fact_user_actions JOIN dim_actions USING (action_key)
    GROUP BY ALL
), grid AS (
    SELECT action_type, unnest((SELECT list(DISTINCT day) FROM counts)) AS event_date
    FROM (SELECT DISTINCT action AS action_type FROM counts)
)
SELECT event_date, action_type,
    coalesce(sum(facts) FILTER (day = event_date), 0)::BIGINT AS events,
    coalesce(sum(facts) FILTER (day < event_date), 0)::BIGINT AS prior_events,
    CASE
        WHEN prior_events = 0 THEN 'no_baseline'
        WHEN 7 * events > 2 * prior_events THEN 'spike'
        WHEN 14 * events < prior_events THEN 'drop'
        ELSE 'normal'
    END AS verdict
FROM grid LEFT JOIN counts ON action = action_type AND day BETWEEN event_date - 7 AND event_date
GROUP BY event_date, action_type
