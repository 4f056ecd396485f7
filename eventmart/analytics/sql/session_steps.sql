-- Every fact's action, with the next action of its session and the gap to it, if there is one.
SELECT action_type AS from_action,
    epoch_us(lead(event_timestamp) OVER in_order) - epoch_us(event_timestamp) AS gap_micros,
    CASE WHEN gap_micros <= 1800000000 THEN lead(action_type) OVER in_order END AS to_action
FROM fact_user_actions JOIN dim_actions USING (action_key)
WINDOW in_order AS (PARTITION BY user_key ORDER BY event_timestamp, fact_key)
