SELECT *, count(*) OVER same_event - 1 AS copies_removed
FROM fact_user_actions
WINDOW same_event AS (PARTITION BY user_key, action_key, event_timestamp, device, location)
QUALIFY fact_key = min(fact_key) OVER same_event
