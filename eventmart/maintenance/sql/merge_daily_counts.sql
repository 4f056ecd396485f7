SELECT event_timestamp::DATE AS event_date, action_type,
    count(*) FILTER (NOT is_added) AS events_before, count(*) FILTER (is_added) AS events_added, count(*) AS events,
    CASE WHEN events_before = 0 THEN 'inserted' WHEN events_added = 0 THEN 'unchanged' ELSE 'updated' END
        AS change_kind
FROM (
    SELECT event_timestamp, action_type, false AS is_added FROM fact_user_actions JOIN dim_actions USING (action_key)
    UNION ALL
    SELECT event_timestamp, action_type, true FROM {{measured_staging}} WHERE NOT is_processed AND fits
)
GROUP BY event_date, action_type
