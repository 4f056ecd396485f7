SELECT *,
    user_id NOT IN (SELECT user_id FROM dim_users) AS new_user,
    action_type NOT IN (SELECT action_type FROM dim_actions) AS new_action
FROM {{build_star_from_raw}}
