SELECT user_id, action_type, event_timestamp, device, location, count(*) AS staged_copies
FROM {{measured_staging}} AS s
WHERE NOT is_processed AND fits AND NOT EXISTS (
    SELECT 1
    FROM fact_user_actions AS f JOIN dim_users AS u USING (user_key) JOIN dim_actions AS a USING (action_key)
    WHERE u.user_id = s.user_id AND a.action_type = s.action_type AND f.event_timestamp = s.event_timestamp
        AND f.device IS NOT DISTINCT FROM s.device AND f.location IS NOT DISTINCT FROM s.location
)
GROUP BY ALL
