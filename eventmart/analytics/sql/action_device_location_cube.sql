SELECT grouping(action_type, device, location)::INT AS rolled_up, action_type, device, location,
    count(*) AS events, count(DISTINCT user_key) AS users
FROM fact_user_actions JOIN dim_actions USING (action_key)
GROUP BY CUBE (action_type, device, location)
HAVING count(*) > 0
